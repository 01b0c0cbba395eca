"""Small hand-built tables for boundary tests."""

from __future__ import annotations

from datetime import datetime

from tripmart.schemas import RAW_TRIP_SCHEMA

BASE_TRIP = {
    "VendorID": 1,
    "tpep_pickup_datetime": datetime(2025, 11, 3, 10, 0, 0),
    "tpep_dropoff_datetime": datetime(2025, 11, 3, 10, 20, 0),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 1.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 12.5,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
}


def raw_trips(spark, *changes: dict):
    """One raw trip per dict: the base trip with those columns replaced."""
    rows = [tuple({**BASE_TRIP, **c}[f] for f in RAW_TRIP_SCHEMA.fieldNames()) for c in changes]
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def code_tables(spark, zones=None, boroughs=None):
    """Code tables with two boroughs, three zones and one code of each other kind."""
    return {
        "boroughs": spark.createDataFrame(boroughs or [(1, "North"), (2, "South")], "borough_id int, name string"),
        "zones": spark.createDataFrame(zones or [(1, "Alder Park", 1), (2, "Birch End", 2), (3, "Cedar Row", 2)],
                                       "zone_id int, name string, borough_id int"),
        "vendor_codes": spark.createDataFrame([(1, "Meter One")], "vendor_id int, name string"),
        "payment_codes": spark.createDataFrame([(1, "Card")], "payment_type_id int, description string"),
        "rate_codes": spark.createDataFrame([(1, "Standard")], "rate_code_id int, description string"),
    }

"""Column names, types and fixed lists shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Source trip columns the cleaning needs, in silver order: (source name, silver name, silver type).
SOURCE_TO_SILVER: list[tuple[str, str, T.DataType]] = [
    ("VendorID", "vendor_id", T.IntegerType()),
    ("tpep_pickup_datetime", "pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", "dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", "passenger_count", T.IntegerType()),
    ("trip_distance", "trip_distance", T.DoubleType()),
    ("RatecodeID", "rate_code_id", T.IntegerType()),
    ("PULocationID", "pu_location_id", T.IntegerType()),
    ("DOLocationID", "do_location_id", T.IntegerType()),
    ("payment_type", "payment_type_id", T.IntegerType()),
    ("fare_amount", "fare_amount", T.DoubleType()),
    ("extra", "extra", T.DoubleType()),
    ("mta_tax", "mta_tax", T.DoubleType()),
    ("tip_amount", "tip_amount", T.DoubleType()),
    ("tolls_amount", "tolls_amount", T.DoubleType()),
    ("improvement_surcharge", "improvement_surcharge", T.DoubleType()),
    ("total_amount", "total_amount", T.DoubleType()),
    ("congestion_surcharge", "congestion_surcharge", T.DoubleType()),
]

REQUIRED_SOURCE_COLUMNS = [src for src, _, _ in SOURCE_TO_SILVER]
SILVER_COLUMNS = [dst for _, dst, _ in SOURCE_TO_SILVER]

SILVER_SCHEMA = T.StructType([T.StructField(dst, typ, True) for _, dst, typ in SOURCE_TO_SILVER])

# The delivered trip file as the meter vendors send it (20 columns).
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)
RAW_TRIP_COLUMNS = RAW_TRIP_SCHEMA.fieldNames()

# Silver columns stored as decimal(10,2) in the fact table.
MONEY_COLUMNS = [
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]
FACT_DECIMAL = T.DecimalType(10, 2)

FACT_COLUMNS = ["trip_id"] + SILVER_COLUMNS
FACT_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType(), False)]
    + [
        T.StructField(name, FACT_DECIMAL if name in MONEY_COLUMNS else typ, True)
        for _, name, typ in SOURCE_TO_SILVER
    ]
)

# Code tables: source table -> (warehouse table, key column, label column, label width).
CODE_TABLES = {
    "boroughs": ("borough", "borough_id", "name", 50),
    "vendor_codes": ("vendor", "vendor_id", "name", 100),
    "payment_codes": ("payment_type", "payment_type_id", "description", 50),
    "rate_codes": ("rate_code", "rate_code_id", "description", 50),
    "zones": ("taxi_zone", "zone_id", "name", 255),
}

# Silver foreign keys: (reference name, silver column, code table, key column, quarantine reason).
TRIP_REFERENCES = [
    ("silver.vendor_id", "vendor_id", "vendor_codes", "vendor_id", "unknown_vendor"),
    ("silver.rate_code_id", "rate_code_id", "rate_codes", "rate_code_id", "unknown_rate_code"),
    ("silver.pu_location_id", "pu_location_id", "zones", "zone_id", "unknown_pickup_zone"),
    ("silver.do_location_id", "do_location_id", "zones", "zone_id", "unknown_dropoff_zone"),
    ("silver.payment_type_id", "payment_type_id", "payment_codes", "payment_type_id", "unknown_payment_type"),
]

# Fare model inputs in their fixed order, and the label.
FEATURE_COLUMNS = [
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "passenger_count",
    "pickup_hour",
    "pickup_day_of_week",
]
LABEL_COLUMN = "total_amount"
TRAINING_COLUMNS = FEATURE_COLUMNS + [LABEL_COLUMN]

# Route history used when a route has never been driven: (min, max, mean) miles.
DEFAULT_ROUTE_HISTORY = (0.1, 50.0, 2.5)

# Zones offered when the zone table is empty: (name, zone id).
FALLBACK_ZONES = [("JFK Airport", 132), ("LaGuardia Airport", 138), ("Times Square", 230)]

# Airport zones for the airport summary.
AIRPORT_ZONES = (1, 132, 138)

# Rejected silver rows with the sorted list of constraints each breaks.
QUARANTINE_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])

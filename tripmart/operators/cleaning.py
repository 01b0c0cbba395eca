"""Raw trips to silver: check the schema, rename and type 17 columns, keep valid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import REQUIRED_SOURCE_COLUMNS, SOURCE_TO_SILVER


class MissingColumnsError(ValueError):
    """The delivered file lacks columns the cleaning needs."""


def source_schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per required source column: position, name, presence and the file's SQL type.

    Names match exactly (case matters). Extra columns are not listed.
    """
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = [
        (i + 1, name, name in types, types.get(name))
        for i, name in enumerate(REQUIRED_SOURCE_COLUMNS)
    ]
    out = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("source_column", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
            T.StructField("source_type", T.StringType(), True),
        ]
    )
    return spark.createDataFrame(rows, out)


def require_source_columns(schema: T.StructType) -> None:
    """Raise :class:`MissingColumnsError` naming every required column the schema lacks."""
    have = set(schema.fieldNames())
    missing = [c for c in REQUIRED_SOURCE_COLUMNS if c not in have]
    if missing:
        raise MissingColumnsError(f"trip file lacks required columns: {', '.join(missing)}")


def rename_cast(raw: DataFrame) -> DataFrame:
    """Select the 17 source columns in silver order, renamed and cast.

    A value the target type cannot hold becomes NULL (``try_cast``); all other
    columns are dropped. Timestamps stay wall-clock ``timestamp_ntz``.
    """
    require_source_columns(raw.schema)
    return raw.select([F.col(src).try_cast(typ).alias(dst) for src, dst, typ in SOURCE_TO_SILVER])


def valid_trip(df: DataFrame) -> DataFrame:
    """Keep trips with ``trip_distance > 0`` and ``total_amount > 0``.

    NULL in either drops the row. NaN compares greater than every number in
    Spark, so NaN passes and is dealt with downstream.
    """
    return df.where((F.col("trip_distance") > 0) & (F.col("total_amount") > 0))


def clean_trips(raw: DataFrame) -> DataFrame:
    """Raw trips to silver: rename, cast, project and filter in one narrow stage."""
    return valid_trip(rename_cast(raw))


# Expected-result SQL (DuckDB dialect) for the silver trips, over a view named taxi_trips.
SILVER_TRIPS_SQL = """
SELECT TRY_CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance,
       TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
       TRY_CAST(PULocationID AS INTEGER) AS pu_location_id,
       TRY_CAST(DOLocationID AS INTEGER) AS do_location_id,
       TRY_CAST(payment_type AS INTEGER) AS payment_type_id,
       CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(extra AS DOUBLE) AS extra,
       CAST(mta_tax AS DOUBLE) AS mta_tax,
       CAST(tip_amount AS DOUBLE) AS tip_amount,
       CAST(tolls_amount AS DOUBLE) AS tolls_amount,
       CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
       CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge
FROM taxi_trips
WHERE trip_distance > 0 AND total_amount > 0
"""

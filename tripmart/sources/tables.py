"""Read the delivered tables: one Parquet dataset per table in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from tripmart.schemas import RAW_TRIP_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``source_dir`` (any Hadoop URI)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a delivered table with the schema stored in its Parquet footers."""
    return spark.read.parquet(table_path(source_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset at any Hadoop URI, schema from its footers."""
    return spark.read.parquet(path)


def stream_table(spark: SparkSession, source_dir: str, table: str = "taxi_trips",
                 schema: T.StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read delivered files of ``table`` as a stream, with the schema declared up front.

    Every file matching ``<table>*.parquet`` that lands in ``source_dir`` is
    read once; the sink's checkpoint records which files were taken.
    """
    reader = spark.readStream.schema(schema or RAW_TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")

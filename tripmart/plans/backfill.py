"""Land trip files of several months, whose columns and types differ, as one raw layer."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.cleaning import require_source_columns
from tripmart.operators.sizing import spread
from tripmart.schemas import RAW_TRIP_SCHEMA
from tripmart.sources.versions import PublishedFolder


def _unchanged(name: str, source: T.DataType, target: T.DataType) -> Column:
    """A column in its target type; a value that the type cannot hold fails the job."""
    column = F.col(f"`{name}`")
    if source == target:
        return column
    cast = column.try_cast(target)
    lost = column.isNotNull() & ~F.coalesce(cast.try_cast(source) == column, F.lit(False))
    return F.when(lost, F.raise_error(F.concat(F.lit(f"{name} does not fit {target.simpleString()}: "), column.cast("string")))).otherwise(cast)


def align_trips(trips: DataFrame, source_file: str) -> DataFrame:
    """Trips of one file with the columns and types of the raw layer, and the file they came from.

    Columns match by name whatever their case or place. A column the file lacks is NULL; one of the 17 that
    cleaning needs must not be missing. All values stay as they are.
    """
    names = {f.name.lower(): f for f in trips.schema}
    if len(names) < len(trips.columns):
        raise ValueError(f"{source_file} has columns whose names differ only in case")
    require_source_columns(T.StructType([f for f in RAW_TRIP_SCHEMA if f.name.lower() in names]))
    columns = [_unchanged(names[f.name.lower()].name, names[f.name.lower()].dataType, f.dataType) if f.name.lower() in names
               else F.lit(None).cast(f.dataType) for f in RAW_TRIP_SCHEMA]
    return trips.select(*[c.alias(f.name) for c, f in zip(columns, RAW_TRIP_SCHEMA, strict=True)], F.lit(source_file).alias("source_file"))


def backfill_raw(spark: SparkSession, files: dict[str, str], layer: PublishedFolder) -> DataFrame:
    """Land all ``files`` (name: location) as the new content of a raw layer, and return it.

    Every file's columns are checked before anything is written. Readers of the layer switch to the new content
    once all of it is there, so a run that fails or is repeated leaves one whole copy.
    """
    parts = [align_trips(spread(spark.read.parquet(path)), name) for name, path in files.items()]
    merged = functools.reduce(DataFrame.unionByName, parts)
    return spark.read.parquet(layer.build(merged.write.parquet))

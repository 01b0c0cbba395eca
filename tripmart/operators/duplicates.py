"""Repeated raw records: measure and remove exact copies.

Two records are the same when every column is equal, NULL matching NULL
and NaN matching NaN, which is how Spark groups keys. Grouping runs with
map-side partial aggregation, so even a group of copies holding a third of
all rows collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import RAW_TRIP_COLUMNS


def duplicate_report(raw: DataFrame) -> DataFrame:
    """rows, distinct_rows, repeated_groups and extra_copies of a table."""
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "distinct_rows", "repeated_groups",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
    )


def dedup_records(raw: DataFrame) -> DataFrame:
    """One copy of each distinct record, all columns unchanged."""
    return raw.dropDuplicates()


# Expected-result SQL (DuckDB dialect) over a view named taxi_trips.
DUPLICATE_REPORT_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM taxi_trips GROUP BY {", ".join(RAW_TRIP_COLUMNS)})
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_copies
FROM g
"""

DEDUP_RECORDS_SQL = "SELECT DISTINCT * FROM taxi_trips"

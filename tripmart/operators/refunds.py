"""Settle refunds: cancel each refunded charge against its refund before cleaning drops the refunds alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.insights import FARE_PARTS
from tripmart.schemas import RAW_TRIP_COLUMNS

MONEY = [*FARE_PARTS, "total_amount"]
DOUBLES = ["trip_distance", *MONEY]


def settle_refunds(raw: DataFrame) -> DataFrame:
    """Raw records without the charges that were refunded and the refunds that cancel them.

    A refund (total below 0) matches a charge that equals it in all other columns and is its exact opposite in every
    money column; NULL matches NULL, NaN matches NaN and -0 is 0. Each refund cancels one charge. All other records
    stay as they are, repeats included.

    Equal records are counted first, so a group of copies of any size is one row per task before anything is sorted.
    """
    # Grouping takes -0 for 0; the marks keep such records apart, so that those left over come back unchanged.
    marks = F.concat(*[F.when(F.col(c).cast("string") == "-0.0", "-").otherwise("+") for c in DOUBLES])
    counted = raw.select(*RAW_TRIP_COLUMNS, marks.alias("_marks")).groupBy(*RAW_TRIP_COLUMNS, "_marks").agg(F.count(F.lit(1)).alias("_n"))

    total = F.col("total_amount")
    refund = F.coalesce(total < 0, F.lit(False))
    charge = F.coalesce((total > 0) & ~F.isnan(total), F.lit(False))
    # A charge and its refund share this key. At most 4,096 rows do: two signs, and eleven numbers that may be -0.
    key = [F.when(refund, -F.col(c)).otherwise(F.col(c)) if c in MONEY else F.col(c) for c in RAW_TRIP_COLUMNS]
    group = Window.partitionBy(*key)
    before = F.coalesce(F.sum("_n").over(group.partitionBy(*key, refund).orderBy("_marks").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = F.least(F.sum(F.when(refund, F.col("_n")).otherwise(0)).over(group), F.sum(F.when(charge, F.col("_n")).otherwise(0)).over(group))
    settled = counted.withColumns({"_pairs": pairs, "_before": before})
    left = F.col("_n") - F.greatest(F.lit(0), F.least(F.col("_n"), F.col("_pairs") - F.col("_before")))
    copies = settled.withColumn("_left", left.cast("int")).where("_left > 0")
    amounts = {c: F.when(F.substring("_marks", i + 1, 1) == "-", F.lit(-0.0)).otherwise(F.col(c)) for i, c in enumerate(DOUBLES)}
    return copies.withColumns(amounts).select(*RAW_TRIP_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("_left"))).alias("_copy")).drop("_copy")


_KEY = ", ".join(f"CASE WHEN total_amount < 0 THEN -{c} ELSE {c} END + 0.0" if c in MONEY else c for c in RAW_TRIP_COLUMNS)

# Records left after settling (DuckDB dialect); format with raw=a query that gives the delivered records.
SETTLE_REFUNDS_SQL = f"""
WITH raw AS ({{raw}}),
n AS (SELECT *, row_number() OVER (PARTITION BY {_KEY}, total_amount < 0) AS nth,
             count(*) FILTER (total_amount < 0) OVER (PARTITION BY {_KEY}) AS refunds,
             count(*) FILTER (total_amount > 0 AND NOT isnan(total_amount)) OVER (PARTITION BY {_KEY}) AS charges
      FROM raw)
SELECT {", ".join(RAW_TRIP_COLUMNS)} FROM n WHERE nth > least(refunds, charges)
"""

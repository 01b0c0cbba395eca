"""Reports on raw trip deliveries: clock faults and refunds that cleaning drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.quality import month_bounds
from tripmart.operators.sizing import small_side


def out_of_period_trips(raw: DataFrame, month: str = "2025-11") -> DataFrame:
    """Raw trips with a pickup outside ``month``, grouped by the 'yyyy-MM' they claim."""
    start, end = month_bounds(month)
    ts = F.col("tpep_pickup_datetime")
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return (
        raw.where(ts.isNotNull() & ((ts < lo) | (ts >= hi)))
        .groupBy(F.date_format(ts, "yyyy-MM").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_pickup"), F.max(ts).alias("last_pickup"))
    )


def refund_report(raw: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Raw records with a negative total by payment type: rows, summed total and share of rows.

    Records are reduced to one row per payment type before the labels are
    attached, so the share window runs over a handful of rows.
    """
    t = F.col("total_amount")
    per = raw.where((t < 0) & ~F.isnan(t)).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(t).alias("total_amount")
    )
    labels = small_side(
        payment_codes.select(F.col("payment_type_id").cast("bigint").alias("payment_type"), "description")
    )
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy())
    return per.join(labels, "payment_type", "left").select(
        "payment_type", "description", "rows", "total_amount", share.alias("share")
    )


# Expected-result SQL (DuckDB dialect) over views taxi_trips and payment_codes.
OUT_OF_PERIOD_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM taxi_trips
WHERE tpep_pickup_datetime < TIMESTAMP '2025-11-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2025-12-01 00:00:00'
GROUP BY 1
"""

REFUND_REPORT_SQL = """
SELECT t.payment_type, p.description, t.rows, t.total_amount, t.rows / sum(t.rows) OVER () AS share
FROM (SELECT payment_type, count(*) AS rows, sum(total_amount) AS total_amount FROM taxi_trips
      WHERE total_amount < 0 AND NOT isnan(total_amount) GROUP BY 1) t
LEFT JOIN payment_codes p ON t.payment_type = p.payment_type_id
"""

"""Compare the stored fact with the trips that were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.warehouse import to_fact_rows, trip_reasons, with_fact
from tripmart.schemas import SILVER_COLUMNS


def expected_fact(delivered: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """The fact rows, without their ids, that one load of the delivered trips gives."""
    accepted = trip_reasons(clean_trips(delivered), codes).where(F.size("reasons") == 0)
    return to_fact_rows(accepted.select(*SILVER_COLUMNS)).drop("trip_id")


def audit_fact(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows per pickup date that the stored fact lacks or holds too often.

    Rows are the same if all columns but ``trip_id`` are equal, NULL being equal to NULL. Both tables are counted in
    one aggregation, the stored copies of a row against the expected ones, so a missing row never makes up for
    an extra one; copies are combined before they are shuffled. Every date of either table has a row:
    ``pickup_date, expected_rows, stored_rows, missing_rows, extra_rows``.
    """
    def side(fact: DataFrame, expects: int) -> DataFrame:
        return fact.select(*SILVER_COLUMNS, F.lit(expects).alias("expects"), F.lit(1 - expects).alias("stores"))

    copies = (side(expected, 1).unionByName(side(stored, 0)).groupBy(*SILVER_COLUMNS)
              .agg(F.sum("expects").alias("expects"), F.sum("stores").alias("stores")))
    more = F.col("expects") - F.col("stores")
    return copies.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.sum("expects").alias("expected_rows"), F.sum("stores").alias("stored_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-more, F.lit(0))).alias("extra_rows"))


# Expected-result SQL (DuckDB dialect): ``{stored}`` is a query for the stored rows, which may read the view ``fact``.
AUDIT_FACT_SQL = with_fact("""
, stored AS ({stored}),
missing AS (SELECT * FROM fact EXCEPT ALL SELECT * FROM stored),
extra AS (SELECT * FROM stored EXCEPT ALL SELECT * FROM fact),
counts AS (
  SELECT CAST(pickup_datetime AS DATE) AS d, 1 AS e, 0 AS s, 0 AS m, 0 AS x FROM fact
  UNION ALL SELECT CAST(pickup_datetime AS DATE), 0, 1, 0, 0 FROM stored
  UNION ALL SELECT CAST(pickup_datetime AS DATE), 0, 0, 1, 0 FROM missing
  UNION ALL SELECT CAST(pickup_datetime AS DATE), 0, 0, 0, 1 FROM extra)
SELECT d AS pickup_date, sum(e) AS expected_rows, sum(s) AS stored_rows, sum(m) AS missing_rows, sum(x) AS extra_rows
FROM counts GROUP BY d
""")

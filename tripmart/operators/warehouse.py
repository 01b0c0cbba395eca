"""Warehouse loads: code tables and the trip fact, each gated by constraint checks.

The warehouse enforces what a relational target would: primary keys unique
and non-null, labels not null and within their width, money and distance
within decimal(10,2), and every code pointing at a row of its code table.
Rows are checked before anything is written, so a failed load leaves the
warehouse as it was.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import fits_fact_decimal, to_fact_decimal
from tripmart.operators.cleaning import SILVER_TRIPS_SQL
from tripmart.operators.sizing import key_set, small_side
from tripmart.schemas import CODE_TABLES, MONEY_COLUMNS, SILVER_COLUMNS, TRIP_REFERENCES

DIMENSION_ORDER = ["boroughs", "vendor_codes", "payment_codes", "rate_codes", "zones"]


class ConstraintViolation(RuntimeError):
    """A load found rows that break warehouse constraints and wrote nothing."""


def _reasons(*checks: tuple[F.Column, str]) -> F.Column:
    """Sorted list of the reason names whose condition holds (NULL conditions do not hold).

    Most rows break no rule, so the list is put together only for those that do.
    """
    broken = [(F.coalesce(cond, F.lit(False)), name) for cond, name in sorted(checks, key=lambda check: check[1])]
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in broken]))
    return F.when(functools.reduce(operator.or_, [cond for cond, _ in broken]), names).otherwise(F.array().cast("array<string>"))


def check_code_table(df: DataFrame, source_name: str, accepted_boroughs: DataFrame | None = None) -> DataFrame:
    """Check one code table row by row against the warehouse constraints.

    Returns table_name, id, label, borough_id and ``reasons``. A NULL key, a key
    held by two or more rows (every copy fails), a NULL label (zone names may be
    NULL), a label longer than its width, and a zone whose non-null borough is
    not an accepted borough are faults.
    """
    table, key, label, width = CODE_TABLES[source_name]
    copies = df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    checked = df.join(small_side(copies), df[key].eqNullSafe(copies[key]), "left").drop(copies[key])
    borough = F.col("borough_id") if "borough_id" in df.columns and source_name == "zones" else F.lit(None)
    checks = [
        (F.col(key).isNull(), "null_key"),
        (F.col(key).isNotNull() & (F.col("_copies") > 1), "repeated_key"),
        (F.col(label).isNull() & F.lit(source_name != "zones"), "null_label"),
        (F.char_length(F.col(label)) > width, "label_too_long"),
    ]
    if source_name == "zones" and accepted_boroughs is not None:
        known = key_set(accepted_boroughs, "borough_id", "_known_borough")
        checked = checked.join(known, F.col("borough_id") == F.col("_known_borough"), "left")
        checks.append((F.col("borough_id").isNotNull() & F.col("_known_borough").isNull(), "unknown_borough"))
    return checked.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("int").alias("id"),
        F.col(label).alias("label"),
        borough.cast("int").alias("borough_id"),
        _reasons(*checks).alias("reasons"),
    )


def check_dimensions(codes: dict[str, DataFrame]) -> DataFrame:
    """All five code tables checked, as one table with ``reasons`` per row."""
    boroughs = check_code_table(codes["boroughs"], "boroughs")
    accepted = boroughs.where(F.size("reasons") == 0).select(F.col("id").alias("borough_id"))
    parts = [boroughs] + [
        check_code_table(codes[name], name, accepted if name == "zones" else None)
        for name in DIMENSION_ORDER[1:]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trip_reasons(silver: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Silver rows with the sorted list of every fact constraint each breaks.

    Rules: pickup or dropoff time NULL; total NULL after conversion to
    decimal(10,2) (so a NaN total is also too wide); a non-null distance or
    amount that decimal(10,2) cannot hold; a non-null vendor, rate code, zone
    or payment code that no row of its code table has. Each code lookup is a
    broadcast join against the table's distinct keys, so all checks run in
    one pass over silver without a shuffle.
    """
    df = silver
    checks: list[tuple[F.Column, str]] = [
        (F.col("pickup_datetime").isNull(), "null_pickup_datetime"),
        (F.col("dropoff_datetime").isNull(), "null_dropoff_datetime"),
        (F.col("total_amount").isNull() | ~fits_fact_decimal(F.col("total_amount")), "null_total_amount"),
    ]
    for c in MONEY_COLUMNS:
        checks.append((~fits_fact_decimal(F.col(c)), f"too_wide_{c}"))
    for i, (_, col, table, key, reason) in enumerate(TRIP_REFERENCES):
        alias = f"_ref{i}"
        df = df.join(key_set(codes[table], key, alias), F.col(col) == F.col(alias), "left")
        checks.append((F.col(col).isNotNull() & F.col(alias).isNull(), reason))
    return df.select(*SILVER_COLUMNS, _reasons(*checks).alias("reasons"))


def to_fact_rows(accepted: DataFrame, first_id: int = 0) -> DataFrame:
    """Accepted silver rows in warehouse types, each with a unique ``trip_id``.

    Ids are ``first_id + monotonically_increasing_id()``: unique and increasing
    within a load, computed per partition with no shuffle and no single-task
    numbering. They are not dense.
    """
    cols = [F.col(c) if c not in MONEY_COLUMNS else to_fact_decimal(F.col(c)).alias(c) for c in SILVER_COLUMNS]
    return accepted.select((F.lit(first_id).cast("bigint") + F.monotonically_increasing_id()).alias("trip_id"), *cols)


@dataclass
class LoadCounts:
    accepted: int
    rejected: int


# Expected-result SQL (DuckDB dialect). Views: taxi_trips and the five code tables.
_AMOUNTS_DEC = ",\n       ".join(f"TRY_CAST({c} AS DECIMAL(10,2)) AS {c}" for c in MONEY_COLUMNS[1:])
_WIDE = ",\n         ".join(
    f"CASE WHEN {c} IS NOT NULL AND TRY_CAST({c} AS DECIMAL(10,2)) IS NULL THEN 'too_wide_{c}' END"
    for c in MONEY_COLUMNS
)
_REFS = ",\n         ".join(
    f"CASE WHEN {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {table} k WHERE k.{key} = s.{col}) "
    f"THEN '{reason}' END"
    for _, col, table, key, reason in TRIP_REFERENCES
)

# Silver rows with the sorted list of every fact constraint they break.
CHECKED_TRIPS_SQL = f"""
SELECT s.*, list_sort(list_filter([
         CASE WHEN pickup_datetime IS NULL THEN 'null_pickup_datetime' END,
         CASE WHEN dropoff_datetime IS NULL THEN 'null_dropoff_datetime' END,
         CASE WHEN TRY_CAST(total_amount AS DECIMAL(10,2)) IS NULL THEN 'null_total_amount' END,
         {_WIDE},
         {_REFS}
       ], lambda x: x IS NOT NULL)) AS reasons
FROM silver s
"""

# Accepted rows in warehouse types, without the surrogate key.
FACT_ROWS_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       TRY_CAST(trip_distance AS DECIMAL(10,2)) AS trip_distance, rate_code_id, pu_location_id,
       do_location_id, payment_type_id,
       {_AMOUNTS_DEC}
FROM checked WHERE len(reasons) = 0
"""


def with_fact(query: str) -> str:
    """Prefix ``query`` with the silver, checked and fact CTEs of the expected-result SQL."""
    return f"WITH silver AS ({SILVER_TRIPS_SQL}), checked AS ({CHECKED_TRIPS_SQL}), fact AS ({FACT_ROWS_SQL}) {query}"


FACT_QUARANTINE_SQL = with_fact(
    "SELECT * FROM checked WHERE len(reasons) > 0"
)

# Accepted code-table rows, one per (table_name, id).
LOAD_DIMENSIONS_SQL = """
WITH b AS (
  SELECT borough_id AS id, name AS label,
         borough_id IS NOT NULL AND count(*) OVER (PARTITION BY borough_id) = 1
           AND name IS NOT NULL AND length(name) <= 50 AS ok
  FROM boroughs),
v AS (
  SELECT vendor_id AS id, name AS label,
         vendor_id IS NOT NULL AND count(*) OVER (PARTITION BY vendor_id) = 1
           AND name IS NOT NULL AND length(name) <= 100 AS ok
  FROM vendor_codes),
p AS (
  SELECT payment_type_id AS id, description AS label,
         payment_type_id IS NOT NULL AND count(*) OVER (PARTITION BY payment_type_id) = 1
           AND description IS NOT NULL AND length(description) <= 50 AS ok
  FROM payment_codes),
r AS (
  SELECT rate_code_id AS id, description AS label,
         rate_code_id IS NOT NULL AND count(*) OVER (PARTITION BY rate_code_id) = 1
           AND description IS NOT NULL AND length(description) <= 50 AS ok
  FROM rate_codes),
z AS (
  SELECT zone_id AS id, name AS label, borough_id,
         zone_id IS NOT NULL AND count(*) OVER (PARTITION BY zone_id) = 1
           AND coalesce(length(name) <= 255, true)
           AND (borough_id IS NULL OR borough_id IN (SELECT id FROM b WHERE ok)) AS ok
  FROM zones)
SELECT 'borough' AS table_name, CAST(id AS INTEGER) AS id, label, CAST(NULL AS INTEGER) AS borough_id FROM b WHERE ok
UNION ALL SELECT 'vendor', id, label, NULL FROM v WHERE ok
UNION ALL SELECT 'payment_type', id, label, NULL FROM p WHERE ok
UNION ALL SELECT 'rate_code', id, label, NULL FROM r WHERE ok
UNION ALL SELECT 'taxi_zone', id, label, borough_id FROM z WHERE ok
"""

"""Data-quality checks that gate the warehouse load and report on raw deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import to_fact_decimal
from tripmart.operators.cleaning import SILVER_TRIPS_SQL
from tripmart.operators.sizing import key_set, small_side
from tripmart.schemas import CODE_TABLES, MONEY_COLUMNS, TRIP_REFERENCES


def _unpivot(row: DataFrame, names: list[tuple[str, ...]], value_cols: list[str], out_names: list[str]) -> DataFrame:
    """Turn one wide aggregate row into one row per named value with ``stack``."""
    n = len(value_cols)
    args = []
    for labels, vc in zip(names, value_cols):
        args.extend([F.lit(x) for x in labels])
        args.append(F.col(vc))
    return row.select(F.stack(F.lit(n), *args).alias(*out_names))


def not_null_check(silver: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for every warehouse column declared NOT NULL, zero counts included.

    Fact columns are counted over silver after conversion, so a NaN total
    counts as NULL. Zone names may be NULL and are not checked.
    """
    fact = silver.agg(
        F.count_if(F.col("pickup_datetime").isNull()).alias("a"),
        F.count_if(F.col("dropoff_datetime").isNull()).alias("b"),
        F.count_if(to_fact_decimal(F.col("total_amount")).isNull()).alias("c"),
    )
    out = _unpivot(
        fact,
        [("fact_taxi_trips", "pickup_datetime"), ("fact_taxi_trips", "dropoff_datetime"),
         ("fact_taxi_trips", "total_amount")],
        ["a", "b", "c"],
        ["table_name", "column_name", "nulls"],
    )
    for source in ["boroughs", "vendor_codes", "payment_codes", "rate_codes"]:
        table, _, label, _ = CODE_TABLES[source]
        part = codes[source].agg(F.count_if(F.col(label).isNull()).alias("n"))
        out = out.unionByName(part.select(F.lit(table).alias("table_name"), F.lit(label).alias("column_name"),
                                          F.col("n").alias("nulls")))
    return out


def key_uniqueness_check(codes: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values that are NULL or held by two or more rows, per code table."""
    out = None
    for source in ["boroughs", "zones", "vendor_codes", "payment_codes", "rate_codes"]:
        _, key, _, _ = CODE_TABLES[source]
        part = (
            codes[source].groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("key_value").isNull() | (F.col("copies") > 1))
            .select(F.lit(source).alias("table_name"), F.col("key_value").cast("int"), "copies")
        )
        out = part if out is None else out.unionByName(part)
    return out


def foreign_key_check(silver: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Codes in silver trips and zones that resolve to no row of their code table.

    Silver is scanned once: its five code columns are stacked into
    (reference, code) pairs and pre-aggregated, and the distinct pairs meet a
    single broadcast set of every known (reference, code) in one anti join.
    A NULL code passes; a code resolves if any row has it.
    """
    stacked = silver.select(
        F.stack(
            F.lit(len(TRIP_REFERENCES)),
            *[x for ref, col, *_ in TRIP_REFERENCES for x in (F.lit(ref), F.col(col).cast("int"))],
        ).alias("reference", "code")
    )
    counts = stacked.where(F.col("code").isNotNull()).groupBy("reference", "code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = None
    for ref, _, table, key, _ in TRIP_REFERENCES:
        part = codes[table].select(F.lit(ref).alias("reference"), F.col(key).cast("int").alias("code"))
        known = part if known is None else known.unionByName(part)
    known = known.where(F.col("code").isNotNull()).distinct()
    trips = counts.join(small_side(known), ["reference", "code"], "left_anti")
    zones = codes["zones"].where(F.col("borough_id").isNotNull())
    zone_part = (
        zones.groupBy(F.col("borough_id").cast("int").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        .join(key_set(codes["boroughs"], "borough_id", "code"), "code", "left_anti")
        .select(F.lit("zones.borough_id").alias("reference"), "code", "rows")
    )
    return trips.select("reference", "code", "rows").unionByName(zone_part)


def width_check(silver: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Labels longer than their width and silver numbers that decimal(10,2) cannot hold.

    14 rows, zero counts included. Length is in Unicode characters; a number
    fails if it is NaN, infinite or 100,000,000 or more once rounded to cents.
    """
    row = silver.agg(
        *[F.count_if(F.col(c).isNotNull() & to_fact_decimal(F.col(c)).isNull()).alias(c) for c in MONEY_COLUMNS]
    )
    out = None
    for source in ["boroughs", "vendor_codes", "payment_codes", "rate_codes", "zones"]:
        _, _, label, width = CODE_TABLES[source]
        part = codes[source].agg(F.count_if(F.char_length(label) > width).alias("violations")).select(
            F.lit(source).alias("table_name"), F.lit(label).alias("column_name"), "violations"
        )
        out = part if out is None else out.unionByName(part)
    silver_rows = _unpivot(row, [("silver", c) for c in MONEY_COLUMNS], MONEY_COLUMNS,
                           ["table_name", "column_name", "violations"])
    return out.unionByName(silver_rows)


RAW_RULES = [
    "null_pickup",
    "dropoff_before_pickup",
    "pickup_outside_month",
    "null_pickup_zone",
    "unknown_zone",
    "unknown_vendor",
    "passengers_out_of_range",
    "nonpositive_distance",
    "nan_distance",
    "distance_over_200",
    "nonpositive_total",
    "nan_total",
    "total_over_200",
]


def month_bounds(month: str) -> tuple[str, str]:
    """('yyyy-MM-01 00:00:00', first instant of the next month) for 'yyyy-MM'."""
    y, m = (int(x) for x in month.split("-"))
    start = date(y, m, 1)
    end = date(y + (m == 12), m % 12 + 1, 1)
    return f"{start} 00:00:00", f"{end} 00:00:00"


def raw_rule_flags(raw: DataFrame, zones: DataFrame, vendors: DataFrame, month: str = "2025-11") -> DataFrame:
    """Raw rows with one boolean column per data-quality rule (NULL counts as false).

    Zone and vendor lookups are broadcast joins against distinct keys, so the
    flags are computed in one narrow pass; the same plan runs on a stream.
    """
    start, end = month_bounds(month)
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    dist, total, pax = F.col("trip_distance"), F.col("total_amount"), F.col("passenger_count")
    zone_keys = key_set(zones, "zone_id", "_pu_zone")
    df = (
        raw.join(zone_keys, pu == F.col("_pu_zone"), "left")
        .join(zone_keys.withColumnRenamed("_pu_zone", "_do_zone"), do == F.col("_do_zone"), "left")
        .join(key_set(vendors, "vendor_id", "_vendor"), F.col("VendorID") == F.col("_vendor"), "left")
    )
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    flags = {
        "null_pickup": pickup.isNull(),
        "dropoff_before_pickup": dropoff < pickup,
        "pickup_outside_month": (pickup < lo) | (pickup >= hi),
        "null_pickup_zone": pu.isNull(),
        "unknown_zone": (pu.isNotNull() & F.col("_pu_zone").isNull()) | (do.isNotNull() & F.col("_do_zone").isNull()),
        "unknown_vendor": F.col("VendorID").isNotNull() & F.col("_vendor").isNull(),
        "passengers_out_of_range": (pax < 1) | (pax > 6),
        "nonpositive_distance": dist <= 0,
        "nan_distance": F.isnan(dist),
        "distance_over_200": (dist > 200) & ~F.isnan(dist),
        "nonpositive_total": total <= 0,
        "nan_total": F.isnan(total),
        "total_over_200": (total > 200) & ~F.isnan(total),
    }
    return df.select(*[F.coalesce(flags[r], F.lit(False)).alias(r) for r in RAW_RULES])


def raw_quality_summary(raw: DataFrame, zones: DataFrame, vendors: DataFrame, month: str = "2025-11") -> DataFrame:
    """Rows breaking each of the 13 raw data-quality rules, zeros included."""
    flags = raw_rule_flags(raw, zones, vendors, month)
    row = flags.agg(*[F.count_if(F.col(r)).alias(r) for r in RAW_RULES])
    return _unpivot(row, [(r,) for r in RAW_RULES], RAW_RULES, ["rule", "rows"])


# Expected-result SQL (DuckDB dialect) for the checks. Views: taxi_trips and the code tables.
NOT_NULL_CHECK_SQL = f"""
WITH silver AS ({SILVER_TRIPS_SQL})
SELECT 'fact_taxi_trips' AS table_name, 'pickup_datetime' AS column_name,
       count(*) FILTER (WHERE pickup_datetime IS NULL) AS nulls FROM silver
UNION ALL SELECT 'fact_taxi_trips', 'dropoff_datetime', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM silver
UNION ALL SELECT 'fact_taxi_trips', 'total_amount',
       count(*) FILTER (WHERE TRY_CAST(total_amount AS DECIMAL(10,2)) IS NULL) FROM silver
UNION ALL SELECT 'borough', 'name', count(*) FILTER (WHERE name IS NULL) FROM boroughs
UNION ALL SELECT 'vendor', 'name', count(*) FILTER (WHERE name IS NULL) FROM vendor_codes
UNION ALL SELECT 'payment_type', 'description', count(*) FILTER (WHERE description IS NULL) FROM payment_codes
UNION ALL SELECT 'rate_code', 'description', count(*) FILTER (WHERE description IS NULL) FROM rate_codes
"""

KEY_UNIQUENESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{src}' AS table_name, CAST({key} AS INTEGER) AS key_value, count(*) AS copies FROM {src} "
    f"GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
    for src, (_, key, _, _) in CODE_TABLES.items()
)

FOREIGN_KEY_CHECK_SQL = f"WITH silver AS ({SILVER_TRIPS_SQL})\n" + "\nUNION ALL\n".join(
    [
        f"SELECT '{ref}' AS reference, CAST({col} AS INTEGER) AS code, count(*) AS rows FROM silver "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL) "
        f"GROUP BY {col}"
        for ref, col, table, key, _ in TRIP_REFERENCES
    ]
    + [
        "SELECT 'zones.borough_id', CAST(borough_id AS INTEGER), count(*) FROM zones "
        "WHERE borough_id IS NOT NULL AND borough_id NOT IN "
        "(SELECT borough_id FROM boroughs WHERE borough_id IS NOT NULL) GROUP BY borough_id"
    ]
)

WIDTH_CHECK_SQL = f"WITH silver AS ({SILVER_TRIPS_SQL})\n" + "\nUNION ALL\n".join(
    [
        f"SELECT '{src}' AS table_name, '{label}' AS column_name, "
        f"count(*) FILTER (WHERE length({label}) > {width}) AS violations FROM {src}"
        for src, (_, _, label, width) in CODE_TABLES.items()
    ]
    + [
        f"SELECT 'silver', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DECIMAL(10,2)) IS NULL) "
        "FROM silver"
        for c in MONEY_COLUMNS
    ]
)

_RAW_RULE_SQL = {
    "null_pickup": "tpep_pickup_datetime IS NULL",
    "dropoff_before_pickup": "tpep_dropoff_datetime < tpep_pickup_datetime",
    "pickup_outside_month": "tpep_pickup_datetime < TIMESTAMP '2025-11-01 00:00:00' "
                            "OR tpep_pickup_datetime >= TIMESTAMP '2025-12-01 00:00:00'",
    "null_pickup_zone": "PULocationID IS NULL",
    "unknown_zone": "(PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT zone_id FROM zones "
                    "WHERE zone_id IS NOT NULL)) OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN "
                    "(SELECT zone_id FROM zones WHERE zone_id IS NOT NULL))",
    "unknown_vendor": "VendorID IS NOT NULL AND VendorID NOT IN (SELECT vendor_id FROM vendor_codes "
                      "WHERE vendor_id IS NOT NULL)",
    "passengers_out_of_range": "passenger_count < 1 OR passenger_count > 6",
    "nonpositive_distance": "trip_distance <= 0",
    "nan_distance": "isnan(trip_distance)",
    "distance_over_200": "trip_distance > 200 AND NOT isnan(trip_distance)",
    "nonpositive_total": "total_amount <= 0",
    "nan_total": "isnan(total_amount)",
    "total_over_200": "total_amount > 200 AND NOT isnan(total_amount)",
}

RAW_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS rows FROM taxi_trips"
    for rule, cond in _RAW_RULE_SQL.items()
)

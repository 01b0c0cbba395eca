"""Further warehouse views: trip durations, tipping and quote demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import to_fact_decimal
from tripmart.functions.temporal import pickup_hour
from tripmart.operators.routes import resolve_zone_names, zone_name_map
from tripmart.operators.sizing import small_side
from tripmart.operators.warehouse import with_fact


def trip_duration_by_hour(fact: DataFrame) -> DataFrame:
    """Per wall-clock pickup hour: trips, mean and longest duration in minutes, and clock faults.

    Durations count only trips whose drop-off is not before the pickup;
    ``dropoff_before_pickup`` counts the others, which the load keeps.
    """
    ts, te = F.col("pickup_datetime"), F.col("dropoff_datetime")
    minutes = F.timestamp_diff("MICROSECOND", ts, te) / 60_000_000.0
    ok = te >= ts
    return fact.groupBy(pickup_hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.when(ok, minutes)).alias("avg_minutes"),
        F.max(F.when(ok, minutes)).alias("max_minutes"),
        F.count_if(~ok).alias("dropoff_before_pickup"),
    )


def tip_share_by_payment(fact: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Per payment type: trips, trips with a tip, and the mean tip as a share of a positive fare."""
    share = F.when(F.col("fare_amount") > 0, F.col("tip_amount").cast("double") / F.col("fare_amount").cast("double"))
    per = fact.groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.avg(share).alias("avg_tip_share"),
    )
    labels = small_side(payment_codes.select("payment_type_id", "description"))
    return per.join(labels, "payment_type_id", "left").select(
        "payment_type_id", "description", "trips", "tipped_trips", "avg_tip_share"
    )


def quote_demand_by_zone(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Typed quote requests per resolved pickup zone; names that resolve to no zone form the NULL row.

    ``unresolved_dropoffs`` counts, per pickup zone, requests whose drop-off
    name did not resolve.
    """
    resolved = resolve_zone_names(requests, zone_name_map(zones))
    return resolved.groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("dropoff_zone_id").isNull()).alias("unresolved_dropoffs"),
    )


def route_speed_stats(fact: DataFrame) -> DataFrame:
    """Per directed route: trips with a positive distance and duration, their mean and top speed in mph."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / 60_000_000.0
    moving = fact.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()
                        & (F.col("trip_distance") > 0)).withColumn("_min", minutes).where(F.col("_min") > 0)
    mph = F.col("trip_distance").cast("double") / (F.col("_min") / 60.0)
    return moving.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(mph).alias("avg_mph"), F.max(mph).alias("max_mph")
    )


def passenger_count_mix(fact: DataFrame) -> DataFrame:
    """Trips, mean total and mean distance per keyed-in passenger count (NULL is its own group)."""
    return fact.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_total"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_distance"),
    )


def store_forward_by_vendor(raw: DataFrame) -> DataFrame:
    """Raw records per vendor code by store-and-forward flag: sent at once, held and sent later, unknown."""
    flag = F.col("store_and_fwd_flag")
    return raw.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag == "Y").alias("held_rows"),
        F.count_if(flag == "N").alias("immediate_rows"),
        F.count_if(flag.isNull()).alias("unknown_rows"),
    )


def zone_hour_balance(fact: DataFrame) -> DataFrame:
    """Drop-offs against pickups per zone and wall-clock hour: where cabs pile up or run short.

    Each trip counts once for its pickup and once for its drop-off, unless that side's zone is NULL. ``net`` is above 0
    where cabs are left over. Both sides come from one pass over the fact.
    """
    pickup = F.struct(F.col("pu_location_id").alias("zone_id"), pickup_hour(F.col("pickup_datetime")).alias("hour"), F.lit(1).alias("pickups"))
    dropoff = F.struct(F.col("do_location_id").alias("zone_id"), pickup_hour(F.col("dropoff_datetime")).alias("hour"), F.lit(0).alias("pickups"))
    sides = fact.select(F.explode(F.array(pickup, dropoff)).alias("side")).select("side.*").where("zone_id is not null")
    counts = sides.groupBy("zone_id", "hour").agg(F.sum("pickups").alias("pickups"), F.sum(1 - F.col("pickups")).alias("dropoffs"))
    return counts.withColumn("net", F.col("dropoffs") - F.col("pickups"))


FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
              "Airport_fee", "cbd_congestion_fee"]


def fare_parts_check(raw: DataFrame) -> DataFrame:
    """Raw records whose fare parts do not add up to the amount charged, by meter vendor and payment type.

    A NULL part counts as 0; amounts are compared in cents. Records with an amount that decimal(10,2) cannot hold, or without
    a total, are ``unchecked_rows``. ``gap`` adds up total minus parts over the ``off_rows``.
    """
    parts = [F.when(F.col(c).isNull(), F.lit(0)).otherwise(to_fact_decimal(F.col(c))).cast("decimal(20,2)") for c in FARE_PARTS]
    gap = to_fact_decimal(F.col("total_amount")).cast("decimal(20,2)") - sum(parts[1:], parts[0])  # NULL if any cannot be held
    off = F.col("gap") != 0
    return raw.select("VendorID", "payment_type", gap.cast("decimal(20,2)").alias("gap")).groupBy("VendorID", "payment_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("gap").isNull()).alias("unchecked_rows"), F.count_if(off).alias("off_rows"),
        F.coalesce(F.sum(F.when(off, F.col("gap"))), F.lit(0)).cast("decimal(20,2)").alias("gap"))


def unresolved_names(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Typed zone names that no zone has, with how often each occurs in either field; NULL is one of them."""
    typed = requests.select(F.explode(F.array("pickup_zone", "dropoff_zone")).alias("typed_name"))
    uses = typed.groupBy("typed_name").agg(F.count(F.lit(1)).alias("uses"))
    names = small_side(zone_name_map(zones).select("zone_name"))
    return uses.join(names, uses["typed_name"] == names["zone_name"], "left_anti")


# Expected-result SQL (DuckDB dialect).
TRIP_DURATION_BY_HOUR_SQL = with_fact("""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       avg(CASE WHEN dropoff_datetime >= pickup_datetime
                THEN (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 END) AS avg_minutes,
       max(CASE WHEN dropoff_datetime >= pickup_datetime
                THEN (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 END) AS max_minutes,
       count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup
FROM fact GROUP BY 1
""")

TIP_SHARE_BY_PAYMENT_SQL = with_fact("""
SELECT t.payment_type_id, p.description, t.trips, t.tipped_trips, t.avg_tip_share
FROM (SELECT payment_type_id, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
             avg(CASE WHEN fare_amount > 0 THEN CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) END)
               AS avg_tip_share
      FROM fact GROUP BY 1) t
LEFT JOIN payment_codes p ON t.payment_type_id = p.payment_type_id
""")

QUOTE_DEMAND_BY_ZONE_SQL = """
WITH m AS (SELECT name AS zone_name, CAST(max(zone_id) AS INTEGER) AS zone_id FROM zones
           WHERE name IS NOT NULL GROUP BY name)
SELECT p.zone_id AS pickup_zone_id, count(*) AS requests, count(*) FILTER (WHERE d.zone_id IS NULL)
       AS unresolved_dropoffs
FROM quote_requests r LEFT JOIN m p ON r.pickup_zone = p.zone_name LEFT JOIN m d ON r.dropoff_zone = d.zone_name
GROUP BY 1
"""

ROUTE_SPEED_STATS_SQL = with_fact("""
, m AS (SELECT pu_location_id, do_location_id, CAST(trip_distance AS DOUBLE) AS d,
               (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS minutes
        FROM fact WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND trip_distance > 0)
SELECT pu_location_id, do_location_id, count(*) AS trips, avg(d / (minutes / 60.0)) AS avg_mph,
       max(d / (minutes / 60.0)) AS max_mph
FROM m WHERE minutes > 0 GROUP BY 1, 2
""")

PASSENGER_COUNT_MIX_SQL = with_fact("""
SELECT passenger_count, count(*) AS trips, avg(CAST(total_amount AS DOUBLE)) AS avg_total,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM fact GROUP BY 1
""")

STORE_FORWARD_BY_VENDOR_SQL = """
SELECT VendorID, count(*) AS rows, count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS held_rows,
       count(*) FILTER (WHERE store_and_fwd_flag = 'N') AS immediate_rows,
       count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS unknown_rows
FROM taxi_trips GROUP BY 1
"""

ZONE_HOUR_BALANCE_SQL = with_fact("""
, sides AS (
  SELECT pu_location_id AS zone_id, hour(pickup_datetime) AS hour, 1 AS p, 0 AS d FROM fact
  UNION ALL SELECT do_location_id, hour(dropoff_datetime), 0, 1 FROM fact)
SELECT zone_id, CAST(hour AS INTEGER) AS hour, sum(p) AS pickups, sum(d) AS dropoffs, sum(d) - sum(p) AS net
FROM sides WHERE zone_id IS NOT NULL GROUP BY ALL
""")

_PARTS = " + ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE CAST(TRY_CAST({c} AS DECIMAL(10,2)) AS DECIMAL(20,2)) END" for c in FARE_PARTS)

FARE_PARTS_CHECK_SQL = f"""
WITH g AS (SELECT VendorID, payment_type, CAST(TRY_CAST(total_amount AS DECIMAL(10,2)) AS DECIMAL(20,2)) - ({_PARTS}) AS gap FROM taxi_trips)
SELECT VendorID, payment_type, count(*) AS rows, count(*) FILTER (gap IS NULL) AS unchecked_rows, count(*) FILTER (gap <> 0) AS off_rows,
       CAST(coalesce(sum(gap) FILTER (gap <> 0), 0) AS DECIMAL(20,2)) AS gap
FROM g GROUP BY ALL
"""

UNRESOLVED_NAMES_SQL = """
WITH t AS (SELECT pickup_zone AS typed_name FROM quote_requests UNION ALL SELECT dropoff_zone FROM quote_requests)
SELECT typed_name, count(*) AS uses FROM t
WHERE typed_name IS NULL OR typed_name NOT IN (SELECT name FROM zones WHERE name IS NOT NULL) GROUP BY typed_name
"""

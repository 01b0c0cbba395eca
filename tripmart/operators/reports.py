"""Reports over the warehouse fact: demand by area and time, fares and routes.

Reports that attach zone or borough names first aggregate the fact by zone
id (a map-side partial aggregation that leaves at most one row per zone per
task), then join the few hundred resulting rows to the code tables. The
fact itself is never shuffled by a skewed key and never joined row by row
to names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import cents
from tripmart.functions.temporal import pickup_hour, weekday_monday0
from tripmart.operators.sizing import small_side
from tripmart.operators.warehouse import with_fact
from tripmart.schemas import AIRPORT_ZONES

_DOUBLE = "double"


def _dbl(name: str) -> F.Column:
    return F.col(name).cast(_DOUBLE)


def zone_boroughs(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """(zone_id, borough) for zones whose borough_id matches a borough; names unchanged."""
    z = zones.select("zone_id", "borough_id").where(F.col("zone_id").isNotNull())
    b = boroughs.select("borough_id", F.col("name").alias("borough"))
    return z.join(small_side(b), "borough_id", "inner").select("zone_id", "borough")


def _by_pickup_borough(partial: DataFrame, zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Attach the pickup borough to rows already aggregated by ``pu_location_id``."""
    zb = small_side(zone_boroughs(zones, boroughs))
    return partial.join(zb, partial["pu_location_id"] == zb["zone_id"], "inner").drop("zone_id")


def borough_volume_report(fact: DataFrame, zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Trips per pickup borough name, busiest first, then by name.

    Trips with a NULL or unmatched pickup zone, or whose zone has no matching
    borough, are left out. Boroughs sharing a name are counted together.
    """
    per_zone = fact.groupBy("pu_location_id").agg(F.count("trip_id").alias("n"))
    return (
        _by_pickup_borough(per_zone, zones, boroughs)
        .groupBy("borough").agg(F.sum("n").cast("bigint").alias("trips"))
        .orderBy(F.desc("trips"), F.asc("borough"))
    )


def hourly_volume_report(fact: DataFrame) -> DataFrame:
    """Trips per wall-clock pickup hour across all dates, in hour order."""
    return (
        fact.groupBy(pickup_hour(F.col("pickup_datetime")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("hour")
    )


def borough_hour_counts(fact: DataFrame, zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Trips per (pickup borough, wall-clock hour)."""
    partial = fact.groupBy("pu_location_id", pickup_hour(F.col("pickup_datetime")).alias("hour")).agg(
        F.count("trip_id").alias("n")
    )
    return (
        _by_pickup_borough(partial, zones, boroughs)
        .groupBy("borough", "hour").agg(F.sum("n").cast("bigint").alias("trips"))
    )


def borough_flows(fact: DataFrame, zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Trips between each pickup borough and drop-off borough; both sides must match."""
    partial = fact.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("n"))
    zb = small_side(zone_boroughs(zones, boroughs))
    pu = zb.select(F.col("zone_id").alias("pu_location_id"), F.col("borough").alias("pickup_borough"))
    do = zb.select(F.col("zone_id").alias("do_location_id"), F.col("borough").alias("dropoff_borough"))
    return (
        partial.join(pu, "pu_location_id").join(do, "do_location_id")
        .groupBy("pickup_borough", "dropoff_borough").agg(F.sum("n").cast("bigint").alias("trips"))
    )


def payment_mix_by_borough(fact: DataFrame, zones: DataFrame, boroughs: DataFrame,
                           payment_codes: DataFrame) -> DataFrame:
    """Trips per (pickup borough, payment type) with the type's description and its share."""
    partial = fact.groupBy("pu_location_id", "payment_type_id").agg(F.count("trip_id").alias("n"))
    per = (
        _by_pickup_borough(partial, zones, boroughs)
        .groupBy("borough", "payment_type_id").agg(F.sum("n").cast("bigint").alias("trips"))
    )
    labels = small_side(payment_codes.select("payment_type_id", "description"))
    total = F.sum("trips").over(Window.partitionBy("borough"))
    return per.join(labels, "payment_type_id", "left").select(
        "borough", "payment_type_id", "description", "trips", (F.col("trips") / total).alias("share")
    )


def exact_percentiles(counts: DataFrame, key: str, value: str, percents: tuple[int, ...] = (50, 90, 99),
                      fanout: int = 1024) -> DataFrame:
    """Exact nearest-rank percentiles per ``key`` from (key, integer value, n) counts.

    The percentile for p is the smallest value with at least ceil(p * n / 100)
    values at or below it. Instead of ranking every distinct value of a group
    in one window, each pass splits the interval still holding the target
    rank into at most ``fanout`` buckets, counts values per (key, percentile,
    bucket) with a partial aggregation, and keeps the bucket where the
    running count crosses the rank. Buckets shrink by ``fanout`` per pass
    until they hold one value, so a group of any size never puts more than
    ``fanout`` rows in one window, and a range of R values needs about
    log(R) / log(fanout) passes. Returns key, trips and one column per percent.
    """
    spark = counts.sparkSession
    counts = counts.checkpoint()
    bounds = counts.agg(F.min(value), F.max(value)).first()
    out_cols = [F.max(F.when(F.col("p") == p, F.col("lo"))).alias(f"p{p}") for p in percents]
    if bounds[0] is None:
        return spark.createDataFrame([], f"{key} string, trips bigint, " + ", ".join(f"p{p} bigint" for p in percents))
    span = int(bounds[1]) - int(bounds[0]) + 1
    level = 0
    while fanout ** (level + 1) < span:
        level += 1
    state = counts.groupBy(key).agg(F.sum("n").cast("bigint").alias("trips"), F.min(value).alias("lo")).select(
        key, "trips", "lo", F.explode(F.array(*[F.lit(p) for p in percents])).alias("p")
    ).select(key, "trips", "lo", "p", F.expr("(trips * p + 99) div 100").alias("need"),
             F.lit(0).cast("bigint").alias("below"))
    for e in range(level, -1, -1):
        width = fanout ** e
        st = small_side(state)
        inside = counts.join(st, key).where(
            (F.col(value) >= F.col("lo")) & (F.col(value) < F.col("lo") + F.lit(width * fanout))
        )
        buckets = inside.groupBy(key, "p", ((F.col(value) - F.col("lo")) / F.lit(width)).cast("bigint").alias("b")) \
            .agg(F.sum("n").alias("c"))
        buckets = buckets.withColumn("cum", F.sum("c").over(Window.partitionBy(key, "p").orderBy("b")))
        crossing = buckets.join(st, [key, "p"]).where(
            (F.col("below") + F.col("cum") >= F.col("need")) & (F.col("below") + F.col("cum") - F.col("c") < F.col("need"))
        )
        state = crossing.select(
            key, "trips", (F.col("lo") + F.col("b") * F.lit(width)).alias("lo"), "p", "need",
            (F.col("below") + F.col("cum") - F.col("c")).alias("below"),
        ).checkpoint()
    return state.groupBy(key).agg(F.max("trips").alias("trips"), *out_cols)


def fare_quantiles_by_borough(fact: DataFrame, zones: DataFrame, boroughs: DataFrame,
                              percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of total_amount per pickup borough.

    Trips are reduced to counts per distinct (zone, amount in cents) with
    map-side partial aggregation, and only those counts get their borough.
    :func:`exact_percentiles` then narrows in on each rank in a few bounded
    passes, so a borough holding a third of all trips is no heavier for one
    task than any other.
    """
    per_zone = fact.where(F.col("total_amount").isNotNull()).groupBy(
        "pu_location_id", cents(F.col("total_amount")).alias("c")).agg(F.count(F.lit(1)).alias("n"))
    per_value = _by_pickup_borough(per_zone, zones, boroughs).groupBy("borough", "c").agg(F.sum("n").alias("n"))
    result = exact_percentiles(per_value, "borough", "c", percents)
    return result.select(
        "borough", "trips",
        *[(F.col(f"p{p}").cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias(f"p{p}") for p in percents],
    )


def zone_hour_demand(fact: DataFrame) -> DataFrame:
    """Trips and mean total per (pickup zone, wall-clock hour)."""
    return (
        fact.where(F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", pickup_hour(F.col("pickup_datetime")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(_dbl("total_amount")).alias("avg_total"))
    )


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Trips and mean total per (weekday with Monday = 0, hour)."""
    ts = F.col("pickup_datetime")
    return fact.groupBy(weekday_monday0(ts).alias("weekday"), pickup_hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(_dbl("total_amount")).alias("avg_total")
    )


def daily_trip_summary(fact: DataFrame) -> DataFrame:
    """Trips, exact revenue, mean distance and mean total per wall-clock pickup date."""
    return fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.avg(_dbl("trip_distance")).alias("avg_distance"),
        F.avg(_dbl("total_amount")).alias("avg_total"),
    )


def vendor_summary(fact: DataFrame) -> DataFrame:
    """Trips, exact revenue and mean distance per vendor code (NULL is its own group)."""
    return fact.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.avg(_dbl("trip_distance")).alias("avg_distance"),
    )


def fare_per_mile_by_rate_code(fact: DataFrame) -> DataFrame:
    """Per rate code: trips with a positive stored distance, mean fare per mile, mean total."""
    return (
        fact.where(F.col("trip_distance") > 0)
        .groupBy("rate_code_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(_dbl("fare_amount") / _dbl("trip_distance")).alias("avg_fare_per_mile"),
            F.avg(_dbl("total_amount")).alias("avg_total"),
        )
    )


def airport_trip_summary(fact: DataFrame, airports: tuple[int, ...] = AIRPORT_ZONES) -> DataFrame:
    """Trips, mean total and mean distance from and to each airport zone.

    One scan: trips touching an airport are stacked into (zone, direction)
    pairs, so a trip between two airports counts under both.
    """
    ids = list(airports)
    pairs = fact.where(F.col("pu_location_id").isin(ids) | F.col("do_location_id").isin(ids)).select(
        F.stack(F.lit(2), F.col("pu_location_id"), F.lit("pickup"), F.col("do_location_id"), F.lit("dropoff"))
        .alias("zone_id", "direction"),
        "total_amount", "trip_distance",
    )
    return (
        pairs.where(F.col("zone_id").isin(ids))
        .groupBy("zone_id", "direction")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(_dbl("total_amount")).alias("avg_total"),
            F.avg(_dbl("trip_distance")).alias("avg_distance"),
        )
    )


def _routes(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())


def route_distance_stats(fact: DataFrame) -> DataFrame:
    """Per directed route: trips with a distance, min, max and mean distance.

    The mean is the exact mean of whole cents rounded half up to a cent,
    computed in integers: (2 * sum + n) div (2 * n).
    """
    d = F.col("trip_distance")
    agg = (
        _routes(fact).where(d.isNotNull())
        .groupBy("pu_location_id", "do_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min(d).alias("min_distance"),
            F.max(d).alias("max_distance"),
            F.sum(cents(d)).alias("_cents"),
        )
    )
    half_up = F.expr("(2 * _cents + trips) div (2 * trips)")
    return agg.select(
        "pu_location_id", "do_location_id", "trips", "min_distance", "max_distance",
        (half_up.cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("avg_distance"),
    )


def route_fare_stats(fact: DataFrame) -> DataFrame:
    """Per directed route: trips, mean total, and mean fare per mile over positive distances."""
    per_mile = F.when(F.col("trip_distance") > 0, _dbl("fare_amount") / _dbl("trip_distance"))
    return _routes(fact).groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(_dbl("total_amount")).alias("avg_total"),
        F.avg(per_mile).alias("avg_fare_per_mile"),
    )


def busiest_routes(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k directed routes with most trips, ranked 1..k (ties by pickup, then drop-off zone).

    Route counts are pre-aggregated per task; the top k are taken without a
    global sort, and only those k rows are numbered.
    """
    counts = _routes(fact).groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pu_location_id", "do_location_id", "trips",
    )


def single_route_trips(fact: DataFrame, pickup_zone: int = 132, dropoff_zone: int = 79) -> DataFrame:
    """Every fact row of one directed route, all columns unchanged."""
    return fact.where((F.col("pu_location_id") == pickup_zone) & (F.col("do_location_id") == dropoff_zone))


def fare_values(fact: DataFrame) -> DataFrame:
    """total_amount with 0 < total < 200, repeats counted: the fares the charts show."""
    t = F.col("total_amount")
    return fact.where((t > 0) & (t < 200)).select(t.alias("v"))


def fare_histogram(fact: DataFrame, bins: int = 50) -> DataFrame:
    """50 equal-width bins over the observed fare range, empty bins included.

    Bin of v is min(bins - 1, floor(bins * (v - lo) / (hi - lo))) computed in
    whole cents, so the maximum lands in the last bin and an inner edge goes
    to the upper bin. A zero range is widened by 0.5 on each side.
    """
    values = fare_values(fact)
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = fact.sparkSession
    schema = "bin int, bin_low double, bin_high double, trips bigint"
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo_c, hi_c = int(round(float(stats["lo"]) * 100)), int(round(float(stats["hi"]) * 100))
    if lo_c == hi_c:
        lo_c, hi_c = lo_c - 50, hi_c + 50
    span = hi_c - lo_c
    b = F.least(F.expr(f"({bins} * (cast(v * 100 as bigint) - {lo_c})) div {span}"), F.lit(bins - 1))
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("trips"))
    lo, w = lo_c / 100.0, span / 100.0 / bins
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_low"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_high"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
    )


def fare_density(fact: DataFrame, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density of the chart fares on a 200-point grid, scaled to bin counts.

    Bandwidth is Scott's rule, s * n^(-1/5) with the sample deviation s.
    Fares are first reduced to counts per distinct value (at most 19,999
    cent values lie strictly between 0 and 200), then each distinct value
    spreads its weight over the grid with a generator, not a join, and the
    contributions are summed per grid point.
    """
    values = fare_values(fact)
    spark = fact.sparkSession
    schema = "point int, x double, density double, scaled_count double"
    stats = values.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(F.col("v").cast(_DOUBLE)).alias("s"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
    ).first()
    n = stats["n"]
    if n < 2 or stats["s"] is None or stats["s"] == 0:
        return spark.createDataFrame([], schema)
    s, lo, hi = float(stats["s"]), float(stats["lo"]), float(stats["hi"])
    h = s * n ** (-0.2)
    norm = n * h * math.sqrt(2 * math.pi)
    per_value = values.groupBy(F.col("v").cast(_DOUBLE).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    spread = per_value.select(
        "v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(
        "point",
        (F.col("c") * F.exp(-F.pow(F.lit(lo) + F.col("point") * F.lit(hi - lo) / F.lit(float(points - 1))
                                   - F.col("v"), 2) / F.lit(2 * h * h)))
        .alias("k"),
    )
    dens = spread.groupBy("point").agg((F.sum("k") / F.lit(norm)).alias("density"))
    return dens.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo) + F.col("point") * F.lit(hi - lo) / F.lit(float(points - 1))).alias("x"),
        "density",
        (F.col("density") * F.lit(n * (hi - lo) / bins)).alias("scaled_count"),
    )


# Expected-result SQL (DuckDB dialect) for the reports, over the fact built by ``with_fact``.
_ZONE_BOROUGH = "SELECT z.zone_id, b.name AS borough FROM zones z JOIN boroughs b ON z.borough_id = b.borough_id"

BOROUGH_VOLUME_SQL = with_fact(f"""
SELECT zb.borough, count(*) AS trips
FROM fact f JOIN ({_ZONE_BOROUGH}) zb ON f.pu_location_id = zb.zone_id
GROUP BY zb.borough ORDER BY trips DESC, borough
""")

HOURLY_VOLUME_SQL = with_fact("""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips FROM fact GROUP BY 1 ORDER BY 1
""")

BOROUGH_HOUR_COUNTS_SQL = with_fact(f"""
SELECT zb.borough, CAST(hour(f.pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM fact f JOIN ({_ZONE_BOROUGH}) zb ON f.pu_location_id = zb.zone_id GROUP BY 1, 2
""")

BOROUGH_FLOWS_SQL = with_fact(f"""
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips
FROM fact f JOIN ({_ZONE_BOROUGH}) p ON f.pu_location_id = p.zone_id
JOIN ({_ZONE_BOROUGH}) d ON f.do_location_id = d.zone_id GROUP BY 1, 2
""")

PAYMENT_MIX_SQL = with_fact(f"""
SELECT t.borough, t.payment_type_id, pc.description, t.trips,
       t.trips / sum(t.trips) OVER (PARTITION BY t.borough) AS share
FROM (SELECT zb.borough, f.payment_type_id, count(*) AS trips
      FROM fact f JOIN ({_ZONE_BOROUGH}) zb ON f.pu_location_id = zb.zone_id GROUP BY 1, 2) t
LEFT JOIN payment_codes pc ON t.payment_type_id = pc.payment_type_id
""")

FARE_QUANTILES_SQL = with_fact(f"""
, v AS (
  SELECT zb.borough, f.total_amount, count(*) AS n
  FROM fact f JOIN ({_ZONE_BOROUGH}) zb ON f.pu_location_id = zb.zone_id
  WHERE f.total_amount IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT borough, total_amount,
         sum(n) OVER (PARTITION BY borough ORDER BY total_amount) AS cum,
         sum(n) OVER (PARTITION BY borough) AS trips
  FROM v)
SELECT borough, CAST(max(trips) AS BIGINT) AS trips,
       min(total_amount) FILTER (WHERE cum >= (trips * 50 + 99) // 100) AS p50,
       min(total_amount) FILTER (WHERE cum >= (trips * 90 + 99) // 100) AS p90,
       min(total_amount) FILTER (WHERE cum >= (trips * 99 + 99) // 100) AS p99
FROM r GROUP BY borough
""")

ZONE_HOUR_DEMAND_SQL = with_fact("""
SELECT pu_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM fact WHERE pu_location_id IS NOT NULL GROUP BY 1, 2
""")

WEEKDAY_HOUR_PROFILE_SQL = with_fact("""
SELECT CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM fact GROUP BY 1, 2
""")

DAILY_TRIP_SUMMARY_SQL = with_fact("""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance, avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM fact GROUP BY 1
""")

VENDOR_SUMMARY_SQL = with_fact("""
SELECT vendor_id, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM fact GROUP BY 1
""")

FARE_PER_MILE_SQL = with_fact("""
SELECT rate_code_id, count(*) AS trips,
       avg(CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE)) AS avg_fare_per_mile,
       avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM fact WHERE trip_distance > 0 GROUP BY 1
""")

AIRPORT_TRIP_SUMMARY_SQL = with_fact("""
SELECT zone_id, direction, count(*) AS trips, avg(CAST(total_amount AS DOUBLE)) AS avg_total,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM (SELECT pu_location_id AS zone_id, 'pickup' AS direction, total_amount, trip_distance FROM fact
      UNION ALL
      SELECT do_location_id, 'dropoff', total_amount, trip_distance FROM fact) t
WHERE zone_id IN (1, 132, 138) GROUP BY 1, 2
""")

ROUTE_DISTANCE_STATS_SQL = with_fact("""
SELECT pu_location_id, do_location_id, count(*) AS trips, min(trip_distance) AS min_distance,
       max(trip_distance) AS max_distance,
       CAST(((2 * sum(CAST(trip_distance * 100 AS BIGINT)) + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(10,2)) AS avg_distance
FROM fact
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND trip_distance IS NOT NULL
GROUP BY 1, 2
""")

ROUTE_FARE_STATS_SQL = with_fact("""
SELECT pu_location_id, do_location_id, count(*) AS trips, avg(CAST(total_amount AS DOUBLE)) AS avg_total,
       avg(CASE WHEN trip_distance > 0 THEN CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE) END)
         AS avg_fare_per_mile
FROM fact WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1, 2
""")

BUSIEST_ROUTES_SQL = with_fact("""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank,
       pu_location_id, do_location_id, trips
FROM (SELECT pu_location_id, do_location_id, count(*) AS trips FROM fact
      WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1, 2) t
ORDER BY trips DESC, pu_location_id, do_location_id LIMIT 20
""")

_FARE_VALUES = "SELECT total_amount AS v FROM fact WHERE total_amount > 0 AND total_amount < 200"

FARE_HISTOGRAM_SQL = with_fact(f"""
, vals AS ({_FARE_VALUES}),
s AS (SELECT CAST(min(v) * 100 AS BIGINT) AS lo0, CAST(max(v) * 100 AS BIGINT) AS hi0 FROM vals),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 50 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 50 ELSE hi0 END AS hi
      FROM s WHERE lo0 IS NOT NULL),
c AS (SELECT least((50 * (CAST(v * 100 AS BIGINT) - lo)) // (hi - lo), 49) AS bin, count(*) AS trips
      FROM vals, e GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, e.lo / 100.0 + g.bin * ((e.hi - e.lo) / 100.0 / 50) AS bin_low,
       e.lo / 100.0 + (g.bin + 1) * ((e.hi - e.lo) / 100.0 / 50) AS bin_high, coalesce(c.trips, 0) AS trips
FROM e, (SELECT range AS bin FROM range(50)) g LEFT JOIN c ON g.bin = c.bin
""")

FARE_DENSITY_SQL = with_fact(f"""
, vals AS ({_FARE_VALUES}),
s AS (SELECT count(*) AS n, stddev_samp(CAST(v AS DOUBLE)) AS sd, CAST(min(v) AS DOUBLE) AS lo,
             CAST(max(v) AS DOUBLE) AS hi FROM vals),
k AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT range AS point FROM range(200)),
d AS (SELECT CAST(v AS DOUBLE) AS v, count(*) AS c FROM vals GROUP BY 1),
dens AS (
  SELECT g.point, k.lo + g.point * (k.hi - k.lo) / 199 AS x,
         sum(d.c * exp(-pow(k.lo + g.point * (k.hi - k.lo) / 199 - d.v, 2) / (2 * k.h * k.h)))
           / (k.n * k.h * sqrt(2 * pi())) AS density,
         any_value(k.n) AS n, any_value(k.hi - k.lo) AS span
  FROM g, k, d GROUP BY g.point, k.lo, k.hi, k.h, k.n)
SELECT CAST(point AS INTEGER) AS point, x, density, density * n * span / 50 AS scaled_count FROM dens
""")

"""How many cabs are on the road, and how many each zone will need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.temporal import pickup_hour, weekday_monday0
from tripmart.operators.warehouse import with_fact

MINUTE, HOUR = 60_000_000, 3_600_000_000  # microseconds


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def cabs_in_use(fact: DataFrame) -> DataFrame:
    """Most and average number of cabs with passengers in every wall-clock hour in which there was one.

    A cab is in use from pickup up to, but not including, drop-off. Trips that end before they start are left out, and
    rows equal in all but their id are one trip.

    Trips become changes of +1 and -1. Changes are added up by moment, then by minute, hour and over all hours, so a
    window never sorts more than the distinct moments of a minute, and a trip of any length costs two changes.
    """
    trips = fact.drop("trip_id").dropDuplicates().where("dropoff_datetime > pickup_datetime")
    start, end = (F.timestamp_diff("MICROSECOND", _epoch(), F.col(c)) for c in ("pickup_datetime", "dropoff_datetime"))
    changes = trips.select(start.alias("start"), end.alias("end")).select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
        # The first moment of an hour counts even if nothing changes then.
        *[F.struct((F.col(c) - F.pmod(F.col(c), F.lit(HOUR))).alias("at"), F.lit(0).alias("change")) for c in ("start", "end")],
    )).alias("c")).select("c.*")
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumns({"minute": F.floor(F.col("at") / MINUTE), "rest": F.lit(HOUR) - F.pmod("at", F.lit(HOUR))})

    in_minute = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minutes = moments.withColumn("level", F.sum("change").over(in_minute)).groupBy("minute").agg(
        F.sum("change").alias("change"), F.max("level").alias("top"), F.sum(F.col("change") * F.col("rest")).alias("time"))
    minutes = minutes.withColumn("hour", F.floor(F.col("minute") / 60))

    in_hour = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    hours = minutes.withColumn("top", F.sum("change").over(in_hour) - F.col("change") + F.col("top")).groupBy("hour").agg(
        F.sum("change").alias("change"), F.max("top").alias("top"), F.sum("time").alias("time"))

    over_hours = Window.orderBy("hour")  # one row per hour of the calendar at most
    hours = hours.withColumns({"after": F.sum("change").over(over_hours.rowsBetween(Window.unboundedPreceding, 0)),
                               "next": F.lead("hour").over(over_hours)})
    before = F.col("after") - F.col("change")
    own = F.struct("hour", (before + F.col("top")).alias("peak"), (before + F.col("time") / HOUR).alias("average"))
    # Hours without a change keep the level of the one before.
    still = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1), F.transform(
        F.sequence(F.col("hour") + 1, F.col("next") - 1),
        lambda h: F.struct(h.alias("hour"), F.col("after").alias("peak"), F.col("after").cast("double").alias("average"))))
    every = hours.select(F.explode(F.concat(F.array(own), F.coalesce(still, F.array()))).alias("h")).select("h.*").where("peak > 0")
    return every.select(F.timestamp_add("HOUR", F.col("hour").cast("int"), _epoch()).alias("hour_start"), "peak", "average")


def forecast_zone_demand(fact: DataFrame, start: str = "2025-11-24 00:00:00", since: str = "2025-11-01 00:00:00",
                         weight: float = 4.0) -> DataFrame:
    """Expected and actual pickups of each zone in every hour of the seven days from ``start``.

    Only trips picked up from ``since`` up to ``start`` are learned from. The expected number is the zone's mean for that hour
    of the week, drawn towards the zone's hourly mean times the whole city's pattern over the day and the week. The
    pattern counts as much as ``weight`` weeks, so zones with few trips follow the city and busy ones themselves.
    """
    begin, first = (F.lit(t).cast("timestamp_ntz") for t in (start, since))
    hour = F.date_trunc("HOUR", "pickup_datetime").cast("timestamp_ntz")
    counts = (fact.where(F.col("pu_location_id").isNotNull() & (F.col("pickup_datetime") >= first)
                         & (F.col("pickup_datetime") < F.timestamp_add("DAY", F.lit(7), begin)))
              .groupBy(F.col("pu_location_id").alias("zone_id"), hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("pickups")).checkpoint())
    slot = [weekday_monday0(F.col("hour_start")).alias("weekday"), pickup_hour(F.col("hour_start")).alias("hour")]
    history = counts.where(F.col("hour_start") < begin).select("zone_id", *slot, "pickups")

    spark = fact.sparkSession
    passed = spark.range(1).select(F.explode(F.sequence(first, F.timestamp_add("HOUR", F.lit(-1), begin), F.expr("interval 1 hour"))).alias("hour_start"))
    weeks = passed.select(*slot).groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("weeks"))
    # The city's pattern: one row for each of the 168 hours of a week.
    city = weeks.join(history.groupBy("weekday", "hour").agg(F.sum("pickups").alias("pickups")), ["weekday", "hour"], "left").fillna(0, ["pickups"])
    by = {"day": Window.partitionBy("weekday"), "hour": Window.partitionBy("hour"), "all": Window.partitionBy()}
    rate = {k: F.sum("pickups").over(w) / F.sum("weeks").over(w) for k, w in by.items()}
    pattern = city.select("weekday", "hour", "weeks", (rate["day"] * rate["hour"] / rate["all"] / rate["all"]).alias("factor"))

    hours = passed.count()
    zones = history.groupBy("zone_id").agg((F.sum("pickups") / hours).alias("mean"))
    own = history.groupBy("zone_id", "weekday", "hour").agg(F.sum("pickups").alias("seen"))
    coming = spark.range(168).select(F.timestamp_add("HOUR", F.col("id").cast("int"), begin).alias("hour_start")).select("hour_start", *slot)
    week = coming.join(pattern, ["weekday", "hour"], "left").fillna(0, ["weeks"]).fillna(1.0, ["factor"])
    week = week.agg(F.collect_list(F.struct("*")).alias("week"))  # 168 entries
    rows = zones.join(F.broadcast(week)).select("zone_id", "mean", F.explode("week").alias("w")).select("zone_id", "mean", "w.*")
    expected = (F.coalesce("seen", F.lit(0)) + weight * F.col("mean") * F.col("factor")) / (F.col("weeks") + weight)
    return (rows.join(own, ["zone_id", "weekday", "hour"], "left").join(counts, ["zone_id", "hour_start"], "left")
            .select("zone_id", "hour_start", expected.alias("forecast"), F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups")))


# Expected-result SQL (DuckDB dialect).
CABS_IN_USE_SQL = with_fact("""
, trips AS (SELECT pickup_datetime AS p, dropoff_datetime AS d FROM (SELECT DISTINCT * FROM fact) WHERE dropoff_datetime > pickup_datetime),
parts AS (SELECT p, d, unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM trips),
moments AS (SELECT h, greatest(h, p) AS t FROM parts GROUP BY ALL),
levels AS (SELECT m.h, m.t, count(*) AS n FROM moments m JOIN parts x ON x.h = m.h AND x.p <= m.t AND m.t < x.d GROUP BY ALL),
peaks AS (SELECT h, max(n) AS peak FROM levels GROUP BY h),
means AS (SELECT h, sum(epoch_us(least(d, h + INTERVAL 1 HOUR)) - epoch_us(greatest(p, h))) / 3600000000.0 AS average FROM parts GROUP BY h)
SELECT h AS hour_start, peak, average FROM peaks JOIN means USING (h)
""")

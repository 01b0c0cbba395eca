"""How far incoming fare queries differ from the trips that the fare model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.model import TRAINING_ROWS_SQL
from tripmart.operators.requests import REQUEST_FEATURES_SQL, fare_query_inputs
from tripmart.schemas import FEATURE_COLUMNS

DISTANCE = "trip_distance"
BUCKETS = 10_000


def _values(rows: DataFrame, side: str) -> DataFrame:
    """``feature, value, train, query``: one row per row and feature that has a value."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS]))
    return rows.select(each.alias("f")).where("f.value is not null").select(
        "f.*", *[F.lit(int(side == s)).alias(s) for s in ("train", "query")])


def _distance_drift(counts: DataFrame, sides: DataFrame) -> DataFrame:
    """Largest difference between the shares of training rows and of queries up to any distance.

    Beyond the training distances the difference only shrinks. Those between are added up in buckets first and then within
    each bucket, so no window sorts all distances.
    """
    at = counts.where(F.col("feature") == DISTANCE).join(F.broadcast(sides), "feature").where("value <= high")
    span = F.nullif(F.col("high") - F.col("low"), F.lit(0.0))
    bucket = F.when(F.col("value") < F.col("low"), -1).otherwise(F.coalesce(F.floor((F.col("value") - F.col("low")) / span * BUCKETS), F.lit(0)))
    gap = F.col("train") / F.col("train_rows") - F.col("query") / F.col("query_rows")
    # All queries below the training distances count at once: only their total matters.
    steps = at.withColumn("bucket", bucket).groupBy("bucket", F.when(F.col("bucket") >= 0, F.col("value")).alias("value")).agg(F.sum(gap).alias("gap"))
    within = steps.withColumn("sum", F.sum("gap").over(Window.partitionBy("bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)))
    buckets = within.groupBy("bucket").agg(F.sum("gap").alias("gap"), F.max("sum").alias("top"), F.min("sum").alias("bottom"))
    before = F.sum("gap").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("gap")
    return buckets.select(F.greatest(F.abs(before + F.col("top")), F.abs(before + F.col("bottom"))).alias("gap")).agg(
        F.lit(DISTANCE).alias("feature"), F.max("gap").alias("drift"))


def fare_query_drift(training: DataFrame, queries: DataFrame) -> DataFrame:
    """``feature, train_rows, query_rows, drift, unseen_queries`` for each feature of the fare model.

    ``drift`` runs from 0 (alike) to 1 (nothing in common). For distances it is the largest difference between the shares of
    rows up to any distance; for other features half the summed differences between the shares of each value. It is
    NULL if there are no rows to compare. ``unseen_queries`` have a value that no training row has, or a distance
    outside the training range. Queries that cannot be priced are left out, and those for right now (without a
    pickup time) have no hour and weekday.
    """
    timed = F.col("pickup_time").isNotNull()
    asked = fare_query_inputs(queries, "2000-01-01 00:00:00").where("reason is null").select(
        F.col("distance").alias(DISTANCE), F.col("pu_loc").alias("pu_location_id"), F.col("do_loc").alias("do_location_id"),
        F.col("passengers").alias("passenger_count"), *[F.when(timed, F.col(c)).alias(c) for c in ("pickup_hour", "pickup_day_of_week")])
    counts = _values(training, "train").unionByName(_values(asked, "query")).groupBy("feature", "value").agg(
        F.sum("train").alias("train"), F.sum("query").alias("query")).checkpoint()
    learned = F.when(F.col("train") > 0, F.col("value"))
    sides = counts.groupBy("feature").agg(F.sum("train").alias("train_rows"), F.sum("query").alias("query_rows"),
                                          F.min(learned).alias("low"), F.max(learned).alias("high")).checkpoint()
    seen = F.when(F.col("feature") == DISTANCE, F.coalesce(F.col("value").between(F.col("low"), F.col("high")), F.lit(False))).otherwise(F.col("train") > 0)
    apart = F.abs(F.try_divide("train", "train_rows") - F.try_divide("query", "query_rows"))
    each = counts.join(F.broadcast(sides), "feature").groupBy("feature").agg(
        (F.sum(apart) / 2).alias("halved"), F.sum(F.when(seen, 0).otherwise(F.col("query"))).alias("unseen_queries"))
    features = training.sparkSession.createDataFrame([(c,) for c in FEATURE_COLUMNS], "feature string")
    distance = _distance_drift(counts, sides.where("train_rows > 0 and query_rows > 0"))
    drift = F.when((F.col("train_rows") > 0) & (F.col("query_rows") > 0),
                   F.when(F.col("feature") == DISTANCE, F.col("drift")).otherwise(F.col("halved")))
    found = features.join(sides, "feature", "left").join(each, "feature", "left").join(distance, "feature", "left")
    none = F.lit(0).cast("bigint")
    return found.select("feature", F.coalesce("train_rows", none).alias("train_rows"), F.coalesce("query_rows", none).alias("query_rows"),
                        drift.alias("drift"), F.coalesce("unseen_queries", none).alias("unseen_queries"))


_OTHERS = [c for c in FEATURE_COLUMNS if c != DISTANCE]

# Expected-result SQL (DuckDB dialect).
FARE_QUERY_DRIFT_SQL = f"""
WITH train AS ({TRAINING_ROWS_SQL}), f AS ({REQUEST_FEATURES_SQL.format(as_of="2000-01-01 00:00:00")}),
query AS (SELECT q.distance AS trip_distance, q.pu_loc AS pu_location_id, q.do_loc AS do_location_id, f.passengers AS passenger_count,
                 CASE WHEN q.pickup_time IS NOT NULL THEN f.pickup_hour END AS pickup_hour,
                 CASE WHEN q.pickup_time IS NOT NULL THEN f.pickup_day_of_week END AS pickup_day_of_week
          FROM fare_queries q JOIN f USING (query_id) WHERE f.reason IS NULL),
points AS (SELECT trip_distance AS x FROM train UNION SELECT trip_distance FROM query),
d AS (SELECT max(abs((SELECT count(*) FROM train WHERE trip_distance <= x) / (SELECT count(*) FROM train)
                   - (SELECT count(*) FROM query WHERE trip_distance <= x) / (SELECT count(*) FROM query))) AS drift FROM points)
SELECT 'trip_distance' AS feature, (SELECT count(*) FROM train) AS train_rows, (SELECT count(*) FROM query) AS query_rows, drift,
       (SELECT count(*) FROM query WHERE coalesce(trip_distance NOT BETWEEN (SELECT min(trip_distance) FROM train)
                                                  AND (SELECT max(trip_distance) FROM train), true)) AS unseen_queries FROM d
""" + "".join(f"""
UNION ALL SELECT '{c}', (SELECT count({c}) FROM train), (SELECT count({c}) FROM query), sum(abs(coalesce(t.n, 0) / (SELECT count({c}) FROM train)
       - coalesce(q.n, 0) / (SELECT count({c}) FROM query))) / 2, CAST(coalesce(sum(q.n) FILTER (t.n IS NULL), 0) AS BIGINT)
FROM (SELECT {c}, count(*) AS n FROM train GROUP BY 1) t
FULL JOIN (SELECT {c}, count(*) AS n FROM query WHERE {c} IS NOT NULL GROUP BY 1) q ON t.{c} = q.{c}""" for c in _OTHERS)

"""Approximate aggregates for very large fact tables: one pass, bounded memory per group.

Each uses Spark's mergeable sketches inside a normal hash aggregation, so
partial sketches are built per task and merged after the shuffle; a hot
group costs one sketch, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.reports import _by_pickup_borough, _routes

# percentile_approx accuracy: relative rank error is 1 / accuracy. Borough sketches are few and can
# afford a fine one; a sketch per route (up to zones^2 of them) is kept smaller, still 5x inside 1%.
QUANTILE_ACCURACY = 2000
ROUTE_MEDIAN_ACCURACY = 500


def approx_fare_quantiles_by_borough(fact: DataFrame, zones: DataFrame, boroughs: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile fares per pickup borough within 1/accuracy rank error.

    Each returned value is one of the borough's fares. Trips are matched to a
    borough by a broadcast join on the zone id, then summarised by a
    quantile sketch per borough.
    """
    matched = _by_pickup_borough(fact.where(F.col("total_amount").isNotNull()), zones, boroughs)
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return matched.groupBy("borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "borough", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_dropoffs_by_zone(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog++ estimate of distinct drop-off zones per pickup zone."""
    return _routes(fact).groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("do_location_id", rsd).alias("dropoff_zones"),
    )


def approx_route_median_distance(fact: DataFrame, accuracy: int = ROUTE_MEDIAN_ACCURACY) -> DataFrame:
    """Exact trips and sketched median distance per directed route (rank error 1/accuracy)."""
    return (
        _routes(fact).where(F.col("trip_distance").isNotNull())
        .groupBy("pu_location_id", "do_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx(F.col("trip_distance").cast("double"), 0.5, accuracy).alias("median_distance"),
        )
    )


def approx_top_routes(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest directed routes in one pass over the fact.

    A route is a pair of zone ids, so there are at most (zones)^2 of them no
    matter how large the fact grows. Counting them with a hash aggregation
    is one pass whose map side keeps one counter per route per task, which
    is as small as a heavy-hitter summary of the same accuracy; the counts
    it returns are exact, so every error bound holds with error zero. The
    top k are taken without a global sort.
    """
    counts = _routes(fact).groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips_estimate")
    )
    return counts.orderBy(F.desc("trips_estimate"), "pu_location_id", "do_location_id").limit(k)

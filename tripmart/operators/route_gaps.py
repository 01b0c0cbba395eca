"""Distances of routes never driven, from chains of driven ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import cents
from tripmart.operators.sizing import small_side


def route_gap_distances(route_stats: DataFrame) -> DataFrame:
    """The shortest chain of driven routes for every pair of different zones that no trip has joined directly.

    ``distance`` adds up the routes' mean distances, ``legs`` is the fewest routes of any chain that short. Pairs without a
    chain are absent.

    Each pass lengthens by one route only the chains that the pass before improved, and ends when none was. There is
    at most one chain for each pair of zones, whatever the number of trips.
    """
    driven = route_stats.where("pu_location_id != do_location_id").select(
        F.col("pu_location_id").alias("start"), F.col("do_location_id").alias("end"), cents(F.col("avg_distance")).alias("length")).checkpoint()
    leg = small_side(driven.select(F.col("start").alias("end"), F.col("end").alias("next"), F.col("length").alias("more")))
    chains = driven.select("start", "end", F.struct("length", F.lit(1).alias("legs"), F.lit(True).alias("new")).alias("best"))
    while True:
        longer = chains.where("best.new").join(leg, "end").where("start != next").select(
            "start", F.col("next").alias("end"),
            F.struct((F.col("best.length") + F.col("more")).alias("length"), (F.col("best.legs") + 1).alias("legs"), F.lit(True).alias("new")).alias("best"))
        known = chains.withColumn("best", F.struct("best.length", "best.legs", F.lit(False).alias("new")))  # sorts before an equal new one
        chains = known.unionByName(longer).groupBy("start", "end").agg(F.min("best").alias("best")).checkpoint()
        if chains.where("best.new").isEmpty():
            break
    gaps = chains.join(driven, ["start", "end"], "left_anti")
    return gaps.select(F.col("start").alias("pu_location_id"), F.col("end").alias("do_location_id"),
                       (F.col("best.length").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("distance"), F.col("best.legs").alias("legs"))

"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1_000  # a key with more than one in so many rows is dealt over several tasks
SPREAD = 256


def join_by_key(rows: DataFrame, facts: DataFrame, key: str, count: str, spread_by: list[str]) -> DataFrame:
    """``rows`` with the columns of ``facts`` (one row per key) except ``count``; rows without facts go.

    ``count`` says how many of ``rows`` have the key. Frequent keys are dealt over ``SPREAD`` tasks by the columns
    ``spread_by``, their facts being copied to each.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    # Fewer than HOT_SHARE keys can be that frequent, whatever the number of rows.
    hot = F.broadcast(facts.where(F.col(count) > total / HOT_SHARE).select(key, F.lit(True).alias("_hot")))
    turn = F.when(F.col("_hot"), F.pmod(F.xxhash64(*spread_by), F.lit(SPREAD)).cast("int")).otherwise(0)
    turns = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    dealt = facts.drop(count).join(hot, key, "left").withColumn("_turn", F.explode(turns)).drop("_hot")
    return rows.join(hot, key, "left").withColumn("_turn", turn).drop("_hot").join(dealt, [key, "_turn"]).drop("_turn")

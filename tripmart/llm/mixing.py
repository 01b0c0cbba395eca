"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents, served in proportion to its target. A document's
virtual finish time is the number of words its source has served up to it, divided by the source's
target. Serving all queues in order of finish time until the budget is spent gives each source its
target, evenly over the whole mix. A source whose target is above its size starts over, up to a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.ordering import running_totals

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source, source_size, before, target``.

    Sources in code point order (null last) weigh ``weights`` in turn. The budget, all words, is shared by
    weight; no source gets over ``max_repeats`` times its size, and what it leaves is shared out among
    the others. ``before`` is the size of the sources ahead in that order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1).cast("bigint"))
    order = [F.col("source").asc_nulls_last()]
    ranked = running_totals(totals, order, {"rank": "one", "upto": "source_size"})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = ranked.select("source", "source_size", (F.col("upto") - F.col("source_size")).alias("before"),
                            weight.alias("weight"), (max_repeats * F.col("source_size")).alias("most")).checkpoint()
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:  # sources only ever become full, each pass at least one more
        is_full = F.col("most") <= per_weight * F.col("weight")
        row = sources.agg(F.sum(is_full.cast("int")), F.sum(F.when(is_full, F.col("most"))),
                          F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] is None or row[0] == full or not row[2]:
            break
        full, per_weight = row[0], (budget - (row[1] or 0)) / row[2]
    target = F.least(F.col("most").cast("double"), per_weight * F.col("weight"))
    return sources.select("source", "source_size", "before", target.alias("target"))


def mix_plan(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", seed: int = 7,
             weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How often the mix takes every document: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` counts words (0 for null and empty texts), ``taken`` the words taken, repeats included. A
    source's queue is shuffled by a hash of the ids, so reruns agree. Documents without words are taken
    when their turn comes and add nothing. Rows with equal ids take turns like others. Copies whose
    finish time ties with the last one taken are taken too.
    """
    sizes = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, max_repeats).checkpoint()
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    queue = running_totals(sizes.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")),
                           [F.col("source").asc_nulls_last(), F.col("turn"), F.col("doc_id")], {"upto": "size"})
    served = (queue.alias("q").join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
              .select("doc_id", "turn", "size", "source_size", "target", (F.col("upto") - F.col("before")).alias("served"))
              .checkpoint())

    def finish(repeat) -> Column:
        return F.try_divide(F.col("source_size") * repeat + F.col("served"), F.col("target"))

    copies = served.select("doc_id", "turn", "size", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("repeat"),
                           "source_size", "served", "target").select("doc_id", "turn", "size", finish(F.col("repeat")).alias("finish"))
    in_order = running_totals(copies.where("finish is not null"), [F.col(c) for c in ("finish", "turn", "doc_id")], {"spent": "size"})
    last = in_order.where(F.col("spent") <= budget).agg(F.max("finish")).first()[0]
    taken = sum(F.coalesce((finish(r) <= F.lit(last)).cast("int"), F.lit(0)) for r in range(max_repeats))
    return served.withColumn("copies", taken).select("doc_id", "size", "source_size", "target", "copies",
                                                     (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", **options) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as :func:`mix_plan` takes it, same columns.

    Rows that share an id are all repeated as often as the one taken most.
    """
    plan = mix_plan(docs, text, source, doc_id, **options).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    rows = docs.select(F.struct("*").alias("row"))  # names in ``docs`` cannot clash with the plan's
    return (rows.join(plan.where("_copies > 0"), F.col("row")[doc_id].eqNullSafe(F.col("doc_id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*"))

"""Mine hard negatives: rows of another label that are almost as near to an anchor as its positives.

Anchors are clustered by direction. For a whole cluster, the angle between its centre and a candidate, less the
angle that the cluster spans, bounds every member's inner product with that candidate. So each cluster's
candidates are sorted by that bound once, and its members walk down the shared list until the bound shows that
nothing further on can be among their best. The result is exact.

Spark deals the candidates over blocks and neighbouring clusters over groups, both of bounded size. One task
compares a group with a block, cluster by cluster, and the blocks' best rows are merged. Candidates that no
member of a group can use are never sent to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.vectors import matrix, sample_share

CLUSTER_SAMPLE = 4_096  # anchors that cluster centres are learned from
MAX_CLUSTERS = 64
MEMBERS = 10_000  # anchors of one group
CANDIDATES = 50_000  # rows of one block
STEP = 1_024  # rows of a list scored at once
MEMBERS_AT_ONCE = 2_000
FIRST_LOOK = 20_000  # rows that first, lower bounds of the best scores come from
NO_FLOOR, NO_CAP = -(1 << 62), 1 << 62


def integer_vectors(rows: DataFrame, scale: int = 256, vec_id: str = "vec_id", label: str = "label",
                    embedding: str = "embedding") -> DataFrame:
    """``vec_id, label, vector`` with each component x as the whole number floor(scale * x), so that scores are exact.

    Left out are rows without an id, label or vector, with null or non-finite components, or with another
    length than most.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = (rows.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("v"))
             .where("vec_id is not null and label is not null and v is not null").where(finite))
    sizes = found.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return (found.where(F.size("v") == (sizes[0]["size"] if sizes else 0))
            .select("vec_id", "label", F.transform("v", lambda x: F.floor(x * scale).cast("int")).alias("vector")))


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector keeps direction zero."""
    length = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(length > 0, length, 1)[:, None], length


def _angles(directions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centres.T, -1, 1))


def _bound(directions: np.ndarray, length: np.ndarray, centres: np.ndarray, spread: np.ndarray | float) -> np.ndarray:
    """Most that a unit vector within ``spread`` of each centre can score with each row."""
    return length[:, None] * np.cos(np.maximum(0, _angles(directions, centres) - spread))


def _centres(anchors: DataFrame) -> np.ndarray:
    """Directions of the cluster centres, by a few rounds of spherical k-means on a bounded sample."""
    count = anchors.count()
    sample = anchors.where(sample_share(count, CLUSTER_SAMPLE, "vec_id")).select("vec_id", "vector").orderBy("vec_id").limit(2 * CLUSTER_SAMPLE)
    points, length = _directions(matrix(sample.toArrow()["vector"]))
    points = np.unique(points[length > 0], axis=0)
    if not len(points):
        return np.zeros((1, points.shape[1]))
    k = min(MAX_CLUSTERS, max(1, int(len(points) ** 0.5 / 2)))
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)]
    for _ in range(8):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        moved, length = _directions(sums)
        centres = np.where(length[:, None] > 0, moved, centres)
    return centres


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers; floating point is used only where it is exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best(slot: np.ndarray, score: np.ndarray, row: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of every slot: higher scores first, ties by smaller id."""
    order = np.lexsort((ids[row], -score, slot))
    ranked = slot[order]
    start = np.searchsorted(ranked, ranked)  # where each slot begins
    return order[np.arange(len(order)) - start < k]


def _walk(members: dict, rows: dict, bound: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk a list sorted by descending ``bound``; returns (slot, score, row) of each slot's first ``k`` rows.

    A member has as many slots as ``floor`` and ``cap`` have columns; a slot takes scores from floor to cap.
    """
    slots = members["floor"].shape[1]
    least = members["floor"].copy()  # scores below this are of no use to the slot
    slot = score = row = np.empty(0, np.int64)
    active = np.arange(len(least))
    for at in range(0, len(bound), STEP):
        # Members for whom nothing further on can count are done. The margin covers rounding.
        reach = members["length"][active] * bound[at]
        active = active[reach + np.abs(reach) * 1e-9 + 1e-3 >= least[active].min(axis=1)]
        if not len(active):
            break
        part = slice(at, at + STEP)
        scores = _products(members["vector"][active], rows["vector"][part])
        fits = (members["label"][active][:, None] == rows["label"][part][None, :]) == same_label
        fits &= members["id"][active][:, None] != rows["id"][part][None, :]
        for j in range(slots):
            who, what = np.nonzero(fits & (scores >= least[active, j][:, None]) & (scores <= members["cap"][active, j][:, None]))
            if not len(who):
                continue
            slot = np.concatenate([slot, active[who] * slots + j])
            score = np.concatenate([score, scores[who, what]])
            row = np.concatenate([row, what + at])
        keep = _best(slot, score, row, rows["id"], k)
        slot, score, row = slot[keep], score[keep], row[keep]
        full, first, count = np.unique(slot, return_index=True, return_counts=True)
        last = score[first + count - 1]
        full, last = full[count == k], last[count == k]
        least[full // slots, full % slots] = np.maximum(least[full // slots, full % slots], last)
    return slot, score, row


def _codes(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers that are equal where the labels are."""
    both = pa.chunked_array([left, right.cast(left.type)]).unify_dictionaries().combine_chunks().dictionary_encode()
    codes = both.indices.to_numpy()
    return codes[:len(left)], codes[len(left):]


def _search(anchors: DataFrame, rows: DataFrame, centres: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, slot, vec_id, score``: at least the first ``k`` fitting rows of every slot of every anchor.

    ``anchors`` have columns ``floors`` and ``caps``, one number for each slot.
    """
    spark = rows.sparkSession
    dealt = spark.sparkContext.broadcast(centres)  # at most MAX_CLUSTERS vectors
    parts = max(1, -(-anchors.count() // MEMBERS))  # a cluster with very many anchors has several lists

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions, length = _directions(matrix(batch.column("vector")))
            angle = _angles(directions, dealt.value)
            cluster = angle.argmin(axis=1)
            spread = np.where(length > 0, angle[np.arange(len(angle)), cluster], 0.0)
            least = np.array([min(f) for f in batch.column("floors").to_pylist()], np.float64)
            need = np.where(length > 0, least / np.where(length > 0, length, 1), np.where(least <= 0, -np.inf, np.inf))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster, pa.int32()), pa.array(spread), pa.array(need)],
                                             names=[*batch.schema.names, "cluster", "spread", "need"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    placed = anchors.mapInArrow(place, f"{fields}, cluster int, spread double, need double").withColumn(
        "list", F.col("cluster") * parts + F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).checkpoint()
    # One row per list; lists side by side form groups of about MEMBERS anchors.
    lists = placed.groupBy("list").agg(F.first("cluster").alias("cluster"), F.max("spread").alias("spread"), F.min("need").alias("need"),
                                       F.count("*").alias("members")).orderBy("list").toArrow()
    to = {n: lists[n].to_numpy() for n in lists.column_names}
    to["group"] = np.cumsum(to["members"]) // (MEMBERS + 1)
    known = spark.sparkContext.broadcast(to)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to = known.value
        groups, first = np.unique(to["group"], return_index=True)
        for batch in batches:
            directions, length = _directions(matrix(batch.column("vector")))
            bound = _bound(directions, length, dealt.value[to["cluster"]], to["spread"])
            useful = np.logical_or.reduceat(bound + np.abs(bound) * 1e-9 + 1e-3 >= to["need"], first, axis=1)
            for place, group in enumerate(groups):
                part = batch.filter(pa.array(useful[:, place]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(part), group, np.int64))],
                                                 names=[*batch.schema.names, "group"])

    blocks = max(1, -(-rows.count() // CANDIDATES))
    row_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    offered = rows.mapInArrow(offer, f"{row_fields}, group bigint").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    group_of = spark.createDataFrame([(int(a), int(b)) for a, b in zip(to["list"], to["group"])], "list int, group bigint")
    asking = placed.join(F.broadcast(group_of), "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            right = right.sort_by("vec_id")
            own, other = _codes(left["label"].combine_chunks(), right["label"].combine_chunks())
            candidates = {"id": right["vec_id"].to_numpy(), "label": other, "vector": matrix(right["vector"])}
            directions, length = _directions(candidates["vector"])
            anchors = {"id": left["vec_id"].to_numpy(), "label": own, "vector": matrix(left["vector"]),
                       "floor": np.array(left["floors"].to_pylist(), np.int64), "cap": np.array(left["caps"].to_pylist(), np.int64)}
            anchors["length"] = np.linalg.norm(anchors["vector"], axis=1)
            lists, cluster, spread = (left[c].to_numpy() for c in ("list", "cluster", "spread"))
            for at in np.unique(lists):
                members = np.flatnonzero(lists == at)
                bound = _bound(directions, length, dealt.value[cluster[members[:1]]], spread[members].max())[:, 0]
                order = np.argsort(-bound, kind="stable")
                shared = {name: values[order] for name, values in candidates.items()}
                for start in range(0, len(members), MEMBERS_AT_ONCE):
                    some = {name: values[members[start:start + MEMBERS_AT_ONCE]] for name, values in anchors.items()}
                    slot, score, row = _walk(some, shared, bound[order], same_label, k)
                    slots = some["floor"].shape[1]
                    found.append((some["id"][slot // slots], slot % slots, shared["id"][row], score))
        columns = [np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(4)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                        names=["anchor_id", "slot", "vec_id", "score"])

    return asking.groupBy("group", "block").cogroup(offered.groupBy("group", "block")).applyInArrow(
        answer, "anchor_id bigint, slot int, vec_id bigint, score bigint")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of every slot, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``rows`` and ``anchors`` have the columns of :func:`integer_vectors`; ids are unique. Scores are inner
    products; higher ones come first, ties by smaller id. An anchor's positives are the first ``positives``
    other rows of its label, and a positive's negatives the first ``negatives`` rows of other labels that score
    between ``least_percent`` percent of the positive's score and the whole of it. Fewer are returned where
    there are no more; a positive with a negative score has none. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.
    """
    rows, anchors = rows.checkpoint(), anchors.checkpoint()
    if anchors.isEmpty():
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                     "positive_score bigint, negative_score bigint")
    centres = _centres(anchors)
    asked = anchors.withColumns({"floors": F.array(F.lit(NO_FLOOR)), "caps": F.array(F.lit(NO_CAP))})
    count = rows.count()
    if count > FIRST_LOOK:  # what a few rows offer bounds each anchor's best scores from below
        look = _first(_search(asked, rows.where(sample_share(count, FIRST_LOOK, "vec_id")), centres, True, positives), positives)
        floors = look.where(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), F.array("score").alias("known"))
        asked = asked.join(floors, "vec_id", "left").withColumn("floors", F.coalesce("known", "floors")).drop("known")
    near = _first(_search(asked, rows, centres, True, positives), positives).checkpoint()
    # At most ``positives`` slots an anchor, padded with slots that take nothing.
    slots = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    nothing = F.array_repeat(F.lit(NO_CAP), F.lit(positives) - F.size("found"))
    floor = F.transform("found", lambda p: F.when(p["score"] >= 0, F.ceil(p["score"] * least_percent / 100).cast("bigint")).otherwise(NO_CAP))
    asked = anchors.join(slots, anchors["vec_id"] == slots["anchor_id"]).select(
        *anchors.columns, F.concat(floor, nothing).alias("floors"),
        F.concat(F.transform("found", lambda p: p["score"]), F.transform(nothing, lambda _: F.lit(NO_FLOOR))).alias("caps"))
    hard = _first(_search(asked, rows, centres, False, negatives), negatives)
    chosen = near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by a few random Gaussian projections cut into slots. A neighbour at distance r
moves along each projection by a normal variable of deviation r, so the chance that it lies in any
given bucket near the query's is known. A query visits buckets in order of that chance until it has
covered the share it is asked to find; the vectors there are ranked by their exact distance. More
projections make smaller buckets, of which more must be visited; a sample shows how many pay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.hot_keys import join_by_key
from tripmart.llm.vectors import matrix, sample_share, usable_vectors

REACH = 3  # slots visited to either side of the query's, at most
ROWS_PER_GROUP = 8_192
QUERIES_PER_GROUP = 1_024
MAX_FUNCTIONS = 16
VISITS = 64


@dataclass(frozen=True)
class HashIndex:
    """Projections (tables, functions, dimensions), offsets, slot width and the distance neighbours are expected at."""

    projections: np.ndarray
    offsets: np.ndarray
    width: float
    radius: float

    def _slots(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return (vectors @ self.projections[table].T + self.offsets[table]) / self.width

    def _key(self, slots: np.ndarray, table: int) -> np.ndarray:
        key = np.full(slots.shape[:-1], table, np.int64)
        for i in range(slots.shape[-1]):
            key = key * np.int64(1_000_003) + slots[..., i]
        return key

    def bucket(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return self._key(np.floor(self._slots(vectors, table)).astype(np.int64), table)

    def probes(self, vector: np.ndarray, table: int, share: float) -> np.ndarray:
        """Buckets to visit, likeliest first, that hold a neighbour with probability ``share``."""
        at = self._slots(vector[None], table)[0]
        slot = np.floor(at)
        steps = np.arange(-REACH, REACH + 1)
        edges = (np.append(steps, REACH + 1) - (at - slot)[:, None]) * self.width / self.radius
        below = np.array([[0.5 * (1 + math.erf(e / math.sqrt(2))) for e in row] for row in edges])
        chance = np.diff(below, axis=1)
        kept = 256
        while True:
            moves, success = _likeliest(chance, kept)
            reached = np.cumsum(success)
            if reached[-1] >= share or len(success) < kept:
                break
            kept *= 4
        n = int(np.searchsorted(reached, share)) + 1
        return self._key((slot + steps[moves[:n]]).astype(np.int64), table)


def _likeliest(chance: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``kept`` likeliest choices of one column in every row of ``chance``, with their probabilities.

    A part of one of the likeliest choices is itself among the likeliest, so the rest can be left out row by row.
    """
    moves, success = np.empty((1, 0), np.int64), np.ones(1)
    for row in chance:
        joint = (success[:, None] * row).ravel()
        best = np.argsort(-joint, kind="stable")[:kept]
        moves = np.column_stack([moves[best // len(row)], best % len(row)])
        success = joint[best]
    return moves, success


def finest(seen: np.ndarray, radius: float, tables: int, share: float) -> HashIndex:
    """The index whose queries meet the fewest vectors of a table like ``seen``.

    Narrower slots and more functions make smaller buckets, of which a query must visit more. Only indexes
    whose queries visit up to ``VISITS`` buckets of a table on average are tried: each visit sends a copy of the query.
    """
    draw = np.random.default_rng(5)
    projections, offsets = draw.standard_normal((tables, MAX_FUNCTIONS, seen.shape[1])), draw.uniform(0, 1, (tables, MAX_FUNCTIONS))
    best, least = None, math.inf
    for width in (1.5 * radius, 3 * radius, 6 * radius):
        for functions in range(2, MAX_FUNCTIONS + 1):
            index = HashIndex(projections[:, :functions], width * offsets[:, :functions], width, radius)
            visited = [index.probes(v, 0, share) for v in seen[:50]]
            if sum(map(len, visited)) > VISITS * len(visited):
                break
            held, keys = np.sort(index.bucket(seen, 0)), np.concatenate(visited)
            met = (np.searchsorted(held, keys, "right") - np.searchsorted(held, keys)).sum()
            if met < least:
                best, least = index, met
    return best


def fit(vectors: DataFrame, k: int, tables: int, share: float, sample: int) -> HashIndex | None:
    """Choose the index for usable ``vectors`` from about ``sample`` of them; None if there is none.

    The sample shows how far neighbours are: most of its members' k-th neighbours lie within the radius.
    ``share`` is the share of neighbours that each table is to reach.
    """
    rows = vectors.count()
    seen = matrix(vectors.where(sample_share(rows, sample, "vec_id")).select("embedding").toArrow()["embedding"])
    if not len(seen):
        seen = matrix(vectors.limit(1).select("embedding").toArrow()["embedding"])
    if not len(seen):
        return None
    probe = seen[:200]
    squared = (probe**2).sum(1)[:, None] + (seen**2).sum(1) - 2 * probe @ seen.T
    rank = min(len(seen) - 1, max(1, math.ceil(k * len(seen) / rows)))
    near = np.sqrt(np.maximum(np.partition(squared, rank, axis=1)[:, rank], 0))
    return finest(seen, max(float(np.percentile(near, 90)), 1e-9), tables, share)


def _compare(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each (key, part, turn) group for every query sent to it."""
    def rank(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and asked.num_rows:
            ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["embedding"])
            length = (vectors**2).sum(1)
            for q, own in zip(matrix(asked["embedding"]), asked["query_id"].to_numpy(), strict=True):
                near = length - 2 * vectors @ q
                near[ids == own] = np.inf
                bound = np.partition(near, min(k, len(near)) - 1)[min(k, len(near)) - 1]
                slack = 1e-9 * (length.max() + q @ q)  # rounding may not decide who is ranked exactly
                at = np.flatnonzero((near <= bound + slack) & (near < np.inf))
                score = np.sqrt(((vectors[at] - q) ** 2).sum(axis=1))
                at = at[order := np.lexsort((ids[at], score))[:k]]
                found["query_id"].append(np.full(len(at), own))
                found["vec_id"].append(ids[at])
                found["score"].append(score[order])
        return pa.table({n: pa.array(np.concatenate(v) if v else [], pa.float64() if n == "score" else pa.int64())
                         for n, v in found.items()})

    keys = ["key", "part", "turn"]
    return index.groupBy(*keys).cogroup(probes.groupBy(*keys)).applyInArrow(rank, "query_id bigint, vec_id bigint, score double")


def _deal(rows: DataFrame, by: str, own: str, every: str) -> DataFrame:
    """Give each row one number ``own`` by the hash of ``by``, and copy it to all numbers ``every``."""
    return (rows.withColumn(own, F.pmod(F.xxhash64(by), F.col(f"{own}s")).cast("int"))
            .withColumn(every, F.explode(F.sequence(F.lit(0), F.col(f"{every}s") - 1))).drop("parts", "turns"))


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.97, tables: int = 2,
            sample: int = 20_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for every query, nearest first.

    Both tables have ``vec_id`` and ``embedding``; a vector is never its own neighbour. ``score`` is the
    Euclidean distance; ties go to the smaller id. Vectors that cannot be compared (see
    :func:`usable_vectors`) take no part. ``share`` is the share of neighbours the probes are to reach,
    ``sample`` how many vectors the index is fitted on. Queries whose buckets hold fewer than ``k``
    vectors are compared with all vectors.
    """
    vectors = usable_vectors(vectors).checkpoint()
    queries = usable_vectors(queries)
    spark, kind = vectors.sparkSession, vectors.schema["embedding"].dataType.simpleString()
    each = 1 - (1 - share) ** (1 / tables)
    index = fit(vectors, k, tables, each, sample)
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(tables):
                key = pa.array(index.bucket(matrix(batch.column("embedding")), table))
                yield pa.RecordBatch.from_arrays([key, *batch.columns], names=["key", "vec_id", "embedding"])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, vector in enumerate(matrix(batch.column("embedding"))):
                keys = np.concatenate([index.probes(vector, t, each) for t in range(tables)])
                same = batch.take(pa.array(np.full(len(keys), i)))
                yield pa.RecordBatch.from_arrays([pa.array(keys), *same.columns], names=["key", "query_id", "embedding"])

    buckets = vectors.mapInArrow(hashed, f"key bigint, vec_id bigint, embedding {kind}")
    asked = queries.mapInArrow(probed, f"key bigint, query_id bigint, embedding {kind}").distinct()
    # Large buckets are cut into parts of bounded size, their queries into turns, and each part meets each turn.
    held = buckets.groupBy("key").agg(F.count("*").alias("rows"))
    visits = asked.groupBy("key").agg(F.count("*").alias("visits"))
    cells = held.join(visits, "key").select("key", "rows", "visits", F.ceil(F.col("rows") / ROWS_PER_GROUP).cast("int").alias("parts"),
                                            F.ceil(F.col("visits") / QUERIES_PER_GROUP).cast("int").alias("turns")).checkpoint()
    split = _deal(join_by_key(buckets, cells.drop("visits"), "key", "rows", ["vec_id"]), "vec_id", "part", "turn")
    asked = _deal(join_by_key(asked, cells.drop("rows"), "key", "visits", ["query_id"]), "query_id", "turn", "part")
    best = _best(_compare(split, asked, k), k).checkpoint()

    enough = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti").checkpoint()
    if short.isEmpty():
        return best
    grid = [F.lit(0).alias("key"), F.lit(math.ceil(vectors.count() / ROWS_PER_GROUP)).alias("parts"),
            F.lit(math.ceil(short.count() / QUERIES_PER_GROUP)).alias("turns")]
    everything = _deal(vectors.select(*grid, "vec_id", "embedding"), "vec_id", "part", "turn")
    rest = _deal(short.select(*grid, F.col("vec_id").alias("query_id"), "embedding"), "query_id", "turn", "part")
    exact = _best(_compare(everything, rest, k), k)
    return best.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(exact)

"""Near-duplicate embeddings, found on a neighbour graph refined by NN-descent.

Every distinct vector keeps a short list of its nearest known neighbours. Lists start from vectors that
sort next to each other by random hyperplane codes. Then each round compares the neighbours of every
vector with one another, since a neighbour's neighbour is likely a neighbour, and keeps the best. Lists
full of near duplicates grow. Every near duplicate met in a comparison joins two groups, whether or not
it has a place in a list. Rounds go on, each with new codes, until a sample compared with all vectors
shows that the groups are whole; links are then counted exactly inside each group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.vectors import matrix, sample_share, usable_vectors

EDGES = "node bigint, other bigint, similarity double, joins boolean"
BLOCK = 1_024  # vectors compared with as many others at a time
MOST_ASKED = 12_800  # sampled vectors that are compared with all others


def _normal(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = matrix(column)
    return _normal(rows) if len(rows) else rows


def _forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """True cells of a symmetric matrix, fewer than its rows, that join the rows into the same groups as all of them."""
    a, b, left = [np.empty(0, np.int64)], [np.empty(0, np.int64)], near.any(axis=1)
    while left.any():
        edge = np.array([left.argmax()])
        left[edge] = False
        while len(edge):
            link = near[edge] & left
            new = np.flatnonzero(link.any(axis=0))
            a.append(edge[link[:, new].argmax(axis=0)])
            b.append(new)
            left[new] = False
            edge = new
    return np.concatenate(a), np.concatenate(b)


def _compare(ids: np.ndarray, rows: np.ndarray, size: int, threshold: float) -> tuple[np.ndarray, ...]:
    """Columns of ``EDGES``: each row's ``size`` nearest others, and near duplicates that join all groups among the rows."""
    near = rows @ rows.T
    near[ids[:, None] == ids] = -2  # where one table of codes ends and the next starts, a vector can meet itself
    size = min(size, len(ids) - 1)
    best = np.argpartition(-near, size - 1, axis=1)[:, :size].ravel()
    a, b = _forest(near >= threshold)
    node, other = np.concatenate([np.repeat(np.arange(len(ids)), size), a]), np.concatenate([best, b])
    similarity, joins = near[node, other], np.arange(len(node)) >= len(best)
    met = similarity > -2
    return ids[node[met]], ids[other[met]], similarity[met], joins[met]


def _edges(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["node", "other", "similarity", "joins"])


def _best_lists(edges: DataFrame, size: int, threshold: float) -> DataFrame:
    """Each node's ``size`` nearest others, twice as many where those are all near duplicates: ``listed``.

    Edges that join groups are kept beside them.
    """
    order = Window.partitionBy("node").orderBy(F.desc("similarity"), "other")
    ranked = (edges.groupBy("node", "other").agg(F.max("similarity").alias("similarity"), F.max("joins").alias("joins"))
              .withColumn("rank", F.row_number().over(order)))
    listed = (F.col("rank") <= size) | ((F.col("rank") <= 2 * size) & (F.col("similarity") >= threshold))
    return ranked.withColumn("listed", listed).where("listed or joins").drop("rank")


def _by_codes(nodes: DataFrame, tables: range, size: int, threshold: float) -> DataFrame:
    """Compare vectors that are close in the order of a code of random hyperplane sides, per table."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _unit(batch.column("embedding"))
            for table in tables if len(rows) else ():
                planes = np.random.default_rng(table).standard_normal((rows.shape[1], 62))
                codes = ((rows @ planes > 0).astype(np.int64) << np.arange(61, -1, -1)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), table), pa.int32()), pa.array(codes), *batch.columns],
                                                 names=["table", "code", "node", "embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("node").to_numpy(), _unit(batch.column("embedding"))
            for at in range(0, len(ids) - 1, BLOCK // 2):
                yield _edges(*_compare(ids[at:at + BLOCK], rows[at:at + BLOCK], size, threshold))

    kind = nodes.schema["embedding"].dataType.simpleString()
    return (nodes.select("node", "embedding").mapInArrow(code, f"table int, code bigint, node bigint, embedding {kind}")
            .repartitionByRange("table", "code", "node").sortWithinPartitions("table", "code", "node").mapInArrow(compare, EDGES))


def _tables_needed(nodes: int, threshold: float, recall: float) -> int:
    """Tables of codes after which two vectors at the threshold have met with probability ``recall``.

    They meet if they agree on so many sides that about half a block of evenly spread vectors does.
    """
    sides = max(0.0, math.log2(max(1, nodes) / (BLOCK // 2)))
    meet = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** sides
    return 1 if meet >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _refine(nodes: DataFrame, lists: DataFrame, size: int, turn: int, threshold: float) -> DataFrame:
    """Compare the neighbours of every node, in either direction, with one another.

    A node's neighbours are dealt into blocks of about ``4 * size``, in another way at every ``turn``; all blocks
    are compared within themselves, so the work for vectors in very many lists grows in step with those lists.
    """
    known = lists.select("node", "other").unionByName(lists.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
    blocks = known.groupBy("node").agg(F.ceil(F.count("*") / (4 * size)).alias("blocks"))
    block = F.pmod(F.xxhash64(F.lit(turn), "node", "other"), F.col("blocks")).alias("block")
    members = known.join(blocks, "node").select("node", "other", block)
    rows = members.join(nodes.select(F.col("node").alias("other"), "embedding"), "other")
    around = rows.groupBy("node", "block").agg(F.collect_list("other").alias("ids"), F.flatten(F.collect_list("embedding")).alias("flat"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids, flat in zip(batch.column("ids"), batch.column("flat"), strict=True):
                ids = ids.values.to_numpy()
                if len(ids) > 1:
                    rows = flat.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
                    found.append(_compare(ids, _normal(rows), 3, threshold))
            if found:
                yield _edges(*map(np.concatenate, zip(*found, strict=True)))

    return around.select("ids", "flat").mapInArrow(compare, EDGES)


def _audit(placed: DataFrame, asked: pa.Table, threshold: float) -> tuple[int, int]:
    """How many of the vectors ``asked`` have near duplicates in ``placed``, and how many have them all in their own component."""
    ids, components, rows = asked["node"].to_numpy(), asked["component"].to_numpy(), _unit(asked["embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others, of, vectors = batch.column("node").to_numpy(), batch.column("component").to_numpy(), _unit(batch.column("embedding"))
            for at in range(0, len(ids) if len(others) else 0, BLOCK):
                part = slice(at, at + BLOCK)
                near = (rows[part] @ vectors.T >= threshold) & (ids[part, None] != others)
                linked = near.any(axis=1)
                apart = (near & (components[part, None] != of)).any(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ids[part][linked]), pa.array(apart[linked])], names=["node", "apart"])

    each = placed.select("node", "component", "embedding").mapInArrow(compare, "node bigint, apart boolean").groupBy("node").agg(F.max("apart").alias("apart"))
    return tuple(each.agg(F.count("*"), F.count_if(~F.col("apart"))).first())


def _count_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: vectors linked to each node of ``nodes`` within its ``component``, block against block."""
    blocks = nodes.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = nodes.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = (placed.select("component", "block", other, F.lit(True).alias("asks"), "node", "copies", "embedding")
             .unionByName(placed.select("component", F.col("block").alias("other"), other.alias("block"), F.lit(False).alias("asks"), "node", "copies", "embedding")))

    def count(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, copies, rows = table["node"].to_numpy(), table["copies"].to_numpy(), _unit(table["embedding"])
        near = (rows[asks] @ rows[~asks].T >= threshold) & (ids[asks][:, None] != ids[~asks])
        return pa.table({"node": ids[asks], "links": near @ copies[~asks]})

    # Dealt by block as well: the rows lie by component here, and one component may hold most of them.
    return (pairs.repartition("component", "block", "other").groupBy("component", "block", "other").applyInArrow(count, "node bigint, links bigint")
            .groupBy("node").agg(F.sum("links").alias("links")))


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, size: int = 8, tables: int = 6, max_rounds: int = 24,
                    sample: int = 200, recall: float = 0.99) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors`` (``vec_id, embedding``).

    Vectors with a cosine of at least ``threshold`` are linked. ``n_links`` counts the others linked to a
    vector, copies included; ``component_id`` is the smallest id reachable by links; ``kept`` marks that
    vector. Vectors that cannot be compared (see :func:`usable_vectors`) have no links.

    Each round adds ``tables`` tables of codes. Rounds end once there are enough of them for two linked
    vectors to have met with probability ``recall``, and a share ``recall`` of the sampled vectors with links
    has every link inside its group. At least ``sample`` vectors are drawn, and more until half as many have
    links or ``MOST_ASKED`` are drawn. Raises RuntimeError if ``max_rounds`` do not get there.
    """
    usable = usable_vectors(vectors)
    nodes = usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    total = nodes.count()
    needed = _tables_needed(total, threshold, recall)
    lists, joins, wanted = None, None, sample
    for turn in range(max_rounds):
        width = size * 2 ** min(turn // 2, 3)
        met = _by_codes(nodes, range(turn * tables, (turn + 1) * tables), size, threshold)
        lists = _best_lists(met if lists is None else met.unionByName(lists), width, threshold).checkpoint()
        found = _refine(nodes, lists.where("listed"), width, turn, threshold).checkpoint()
        links = lists.unionByName(found, allowMissingColumns=True).where("joins").select("node", "other")
        groups = connected_components(links if joins is None else links.unionByName(joins), "node", "other").checkpoint()
        joins = groups.select("node", F.col("component").alias("other"))
        if (turn + 1) * tables >= needed:
            placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            while True:
                asked = placed.where(sample_share(total, sample, "node")).select("node", "component", "embedding").toArrow()
                linked, whole = _audit(placed, asked, threshold)
                if 2 * linked >= wanted or sample >= min(total, MOST_ASKED):
                    break
                sample = min(4 * sample, MOST_ASKED)
            if whole >= recall * linked:
                break
        lists = lists.where("listed").drop("listed").unionByName(found)
    else:
        raise RuntimeError(f"near duplicates are still missing after {max_rounds} rounds")
    linked = nodes.join(groups, "node").checkpoint()
    counts = _count_links(linked, threshold)
    result = (nodes.join(groups, "node", "left").join(counts, "node", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    own = usable.join(result, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.select("vec_id").join(own.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return own.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))

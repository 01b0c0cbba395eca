"""Near-duplicate documents by SimHash fingerprints, linked by meeting in the middle.

Two 64-bit fingerprints at most ``2 r`` bits apart have a common variant: a value at most ``r`` bits from
both. So every fingerprint stands for all its variants within ``r`` bits, and fingerprints that meet at
a variant are linked. The space of variants is cut into slices by a linear code, and a task forms the
variants of one slice from the fingerprints that have any there. That spreads every group of near copies
over the slices and moves a few dozen copies of a fingerprint in place of its variants.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import add_columns
from tripmart.llm.components import connected_components

VARIANTS_PER_SLICE = 4_000_000
MAX_PARTITION_BITS = 16  # with more slices than that, a partition holds several, and a task takes them one at a time
SENT_AT_ONCE = 2_000_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """Unsigned SimHash of a text's ``words``-word shingles, A-Z lower-cased; 0 if it has no word."""
    import xxhash

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[words - 1:] if len(found) >= words else ends[-1:]
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts.tolist(), last.tolist())), "<u8", len(last))
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", words: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Add ``simhash bigint`` (the fingerprint's 64 bits) to ``docs``, or to its columns ``keep``."""
    def compute() -> Callable[[list], list[pa.Array]]:
        return lambda texts: [pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))]

    return add_columns(docs, "simhash bigint", compute, text, keep)


class VariantSlices:
    """All changes of up to ``radius`` bits, by the slice they move a fingerprint to.

    Each bit of a slice's number is the parity of its own share of a value's bits, so a change moves any value by
    the same code. Bits of one share move it alike: with s slice bits, two changed bits lead to at most
    1 + s + s (s - 1) / 2 slices, so a fingerprint is sent to few of them however many there are.
    """

    def __init__(self, radius: int, slice_bits: int) -> None:
        codes = [1 << bit % slice_bits for bit in range(64)]
        changes, moves = [], []
        for size in range(radius + 1):
            for bits in combinations(range(64), size):
                changes.append(sum(1 << b for b in bits))
                move = 0
                for b in bits:
                    move ^= codes[b]
                moves.append(move)
        order = np.argsort(moves, kind="stable")
        self.moves, first = np.unique(np.array(moves)[order], return_index=True)
        self.changes = dict(zip(self.moves.tolist(), np.split(np.array(changes, np.uint64)[order], first[1:]), strict=True))
        self.codes = codes

    def of(self, values: np.ndarray) -> np.ndarray:
        """Slices of the values themselves."""
        found = np.zeros(len(values), np.int64)
        for bit, code in enumerate(self.codes):
            found ^= ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * code
        return found

    def variants(self, values: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Variants of ``values`` in slice ``part``, and the position of the value each comes from."""
        move = self.of(values) ^ part
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for m in np.unique(move).tolist():
            if m in self.changes:
                own = np.flatnonzero(move == m)
                found.append((values[own, None] ^ self.changes[m][None, :]).ravel())
                owners.append(np.repeat(own, len(self.changes[m])))
        return np.concatenate(found), np.concatenate(owners)


def _meetings(values: np.ndarray, part: int, slices: VariantSlices) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of distinct values that meet at a variant in slice ``part``: the smallest one there and each other one."""
    variants, _ = slices.variants(values, part)
    variants.sort()
    shared = np.unique(variants[1:][variants[1:] == variants[:-1]])
    if not len(shared):
        return values[:0], values[:0]
    variants, owners = slices.variants(values, part)
    at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    meets = shared[at] == variants
    at, members = at[meets], values[owners[meets]]
    order = np.lexsort((members, at))
    at, members = at[order], members[order]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    smallest = np.repeat(members[first], np.diff([*first, len(at)]))
    pairs = np.unique(np.stack([smallest, members], axis=1)[smallest != members], axis=0)
    return pairs[:, 0], pairs[:, 1]


def link_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all values of bigint column ``simhash`` at most ``max_bits`` bits apart.

    Only such pairs are linked, and any such pair is connected by links, but a group that meets at one
    variant is linked to its smallest member instead of all to all. Values must be distinct, not null.
    ``max_bits`` must be even, so that all members of such a group are within it.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    radius = max_bits // 2
    variants = distinct.count() * sum(math.comb(64, k) for k in range(radius + 1))
    slice_bits = max(3, math.ceil(math.log2(max(1, variants / VARIANTS_PER_SLICE))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = VariantSlices(radius, slice_bits)
        size = max(1, SENT_AT_ONCE // len(slices.moves))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                values = batch.column(0).slice(at, size).to_numpy(zero_copy_only=False)
                parts = (slices.of(values.view(np.uint64))[:, None] ^ slices.moves).ravel()
                order = np.argsort(parts, kind="stable")
                named, first = np.unique(parts[order], return_index=True)
                sent = np.split(np.repeat(values, len(slices.moves))[order], first[1:])
                yield pa.RecordBatch.from_arrays([pa.array(named, pa.int32()), pa.array([v.tobytes() for v in sent], pa.binary())],
                                                 names=["part", "sent"])

    def meet(table: pa.Table) -> pa.Table:
        slices = VariantSlices(radius, slice_bits)
        values = np.concatenate([np.frombuffer(b, np.uint64) for b in table["sent"].to_pylist()])
        a, b = _meetings(values, table["part"][0].as_py(), slices)
        close = np.bitwise_count(a ^ b) <= max_bits
        return pa.table({"a": a[close].view(np.int64), "b": b[close].view(np.int64)})

    return (distinct.select("simhash").mapInArrow(send, "part int, sent binary")
            .repartition(1 << min(slice_bits, MAX_PARTITION_BITS), "part").groupBy("part").applyInArrow(meet, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` has 16 hexadecimal digits. Documents whose fingerprints differ in at most
    ``max_bits`` bits are linked; ``component_id`` is the smallest id reachable by links, itself included
    (null if no document of the group has an id). Null, empty and blank texts have fingerprint zero and
    are linked like others.
    """
    marked = (add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", words, ["doc_id"])
              .checkpoint())
    distinct = marked.groupBy("simhash").agg(F.min("doc_id").alias("smallest")).checkpoint()
    groups = connected_components(link_fingerprints(distinct, max_bits))
    linked = distinct.join(groups, distinct["simhash"] == groups["node"], "left").select(
        "simhash", "smallest", F.coalesce("component", "simhash").alias("component")).checkpoint()
    ids = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of = linked.join(ids, "component").select("simhash", "component_id")
    return marked.join(of, "simhash").select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without all but the smallest id of each group of near duplicates.

    Rows without an id stay, and rows that share an id stay or go together.
    """
    groups = near_duplicates(docs, text, doc_id, words, max_bits)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, F.col(doc_id) == F.col("_gone"), "left_anti")

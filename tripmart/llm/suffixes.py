"""Remove long passages that occur more than once, by merging sorted suffixes.

Two equal strings of 200 bytes agree on where the smallest hash of their 100-byte windows lies. Only
suffixes at such anchors are needed, and of those only the ones whose first 100 bytes occur again. Every
task sorts its suffixes and sends them front-coded: each as the length it shares with the one before it
and the rest. Receivers merge the runs with a loser tree that knows how much each suffix shares with the
last one taken, so no byte known to be equal is compared again. The shared lengths left by the merge,
with the bytes in front of each anchor, say which 200-byte strings repeat.
"""

from __future__ import annotations

import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.batches import text_slices
from tripmart.llm.hot_keys import join_by_key
from tripmart.sources.storage import shared_root

SUFFIXES_PER_RUN = 50_000
RUN = "part int, shared binary, rest binary, lengths binary, left binary, owners binary, keys binary, positions binary"


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` bytes in a row, from prefix sums of a polynomial modulo 2^64."""
    base = 0x9E3779B97F4A7C15

    def powers(of: int, n: int) -> np.ndarray:
        factors = np.full(n, of, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    values = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64)[data] * powers(base, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    hashes = (sums[size:] - sums[:-size]) * powers(pow(base, -1, 1 << 64), len(data) - size + 1)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return np.maximum(hashes ^ (hashes >> np.uint64(32)), np.uint64(1))


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` values in a row."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def find_anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, hash) of the smallest window hash in every ``length`` bytes of each text."""
    size = length // 2
    width = length - size + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    ends = np.cumsum([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    hashes = _window_hashes(data, size)
    smallest = _sliding(hashes, width, np.minimum)
    smallest[text[:len(smallest)] != text[length - 1:]] = 0  # strings never cross texts
    padding = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(hashes == _sliding(np.concatenate([padding, smallest, padding]), width, np.maximum))
    return text[chosen], chosen - (ends - np.diff(ends, prepend=0))[text[chosen]], hashes[chosen]


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


class LoserTree:
    """Merges sorted runs of strings, each with the length it shares with the string before it.

    Every waiting string knows how much it shares with the one it last lost to. The one that shares more
    with the last string taken comes first; only equals are compared, from there on.
    """

    def __init__(self, runs: list[tuple[list[bytes], np.ndarray]]) -> None:
        self.strings, self.shared = [r[0] for r in runs], [r[1].tolist() for r in runs]
        self.at = [0] * len(runs)
        self.size = 1 << max(0, len(runs) - 1).bit_length()
        self.losers: list[tuple[int, int]] = [(-1, 0)] * self.size  # (run, shared); run -1 is used up
        self.winner = self._build(1)

    def _head(self, run: int) -> tuple[int, int]:
        if run >= len(self.strings) or self.at[run] >= len(self.strings[run]):
            return -1, 0
        return run, self.shared[run][self.at[run]]

    def _build(self, node: int) -> tuple[int, int]:
        if node >= self.size:
            run, _ = self._head(node - self.size)
            return run, 0
        winner, self.losers[node] = self._play(self._build(2 * node), self._build(2 * node + 1))
        return winner

    def _play(self, a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        if a[0] < 0 or b[0] < 0:
            return (b, a) if a[0] < 0 else (a, b)
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        left, right = self.strings[a[0]][self.at[a[0]]], self.strings[b[0]][self.at[b[0]]]
        same = _shared(left, right, a[1])
        if same == len(left) or (same < len(right) and left[same] < right[same]):
            return a, (b[0], same)
        return b, (a[0], same)

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """(run, position in it, length shared with the string taken before), in order."""
        while self.winner[0] >= 0:
            run, shared = self.winner
            yield run, self.at[run], shared
            self.at[run] += 1
            challenger, node = self._head(run), (run + self.size) // 2
            while node:
                challenger, self.losers[node] = self._play(challenger, self.losers[node])
                node //= 2
            self.winner = challenger


def _pack(found: dict[tuple[bytes, bytes], list[tuple[int, int]]], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Cut suffixes into parts by their first ``size`` bytes; sort and front-code each part."""
    by_part: dict[int, list] = {}
    for (suffix, left), owners in found.items():
        by_part.setdefault(zlib.crc32(suffix[:size]) % parts, []).append((suffix, left, owners))
    for part, rows in by_part.items():
        rows.sort(key=lambda r: r[:2])
        shared = [0] + [_shared(a[0], b[0], 0) for a, b in zip(rows, rows[1:], strict=False)]
        rest = [r[0][s:] for r, s in zip(rows, shared, strict=True)]
        owners = [o for r in rows for o in r[2]]
        columns = [np.array(shared, np.int32).tobytes(), b"".join(rest), np.array([(len(x), len(r[1])) for x, r in zip(rest, rows, strict=True)], np.int32).tobytes(),
                   b"".join(r[1] for r in rows), np.array([len(r[2]) for r in rows], np.int32).tobytes(),
                   np.array([o[0] for o in owners], np.int64).tobytes(), np.array([o[1] for o in owners], np.int64).tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32())] + [pa.array([zlib.compress(c, 1)], pa.binary()) for c in columns],
                                         names=["part", "shared", "rest", "lengths", "left", "owners", "keys", "positions"])


def _unpack(row: dict) -> tuple[list[bytes], np.ndarray, list[bytes]]:
    shared, lengths = np.frombuffer(row["shared"], np.int32), np.frombuffer(row["lengths"], np.int32).reshape(-1, 2)
    ends = np.cumsum(lengths, axis=0)
    suffixes, left, last = [], [], b""
    for s, (a, b), (n, m) in zip(shared.tolist(), ends.tolist(), lengths.tolist(), strict=True):
        last = last[:s] + row["rest"][a - n:a]
        suffixes.append(last)
        left.append(row["left"][b - m:b])
    return suffixes, shared, left


def _repeats(table: pa.Table, length: int) -> pa.Table:
    """Spans around anchors in which every byte lies in a string of ``length`` bytes that repeats."""
    rows = [{n: zlib.decompress(c) for n, c in r.items() if n != "part"} for r in table.to_pylist()]
    runs = [_unpack(r) for r in rows]
    order = np.array(list(LoserTree([r[:2] for r in runs])), np.int64)
    first = np.cumsum([0] + [len(r[0]) for r in runs])[order[:, 0]] + order[:, 1]  # in the order of the runs
    suffix_size = np.array([len(s) for r in runs for s in r[0]])[first]
    left = [x for r in runs for x in r[2]]
    left_size = np.array([len(x) for x in left])[first]
    reach = length - length // 2
    before = np.frombuffer(b"".join(x[::-1].ljust(reach, b"\0") for x in left), np.uint8).reshape(-1, reach)[first]
    owners = np.concatenate([np.frombuffer(r["owners"], np.int32) for r in rows])
    least, most = np.full(len(first), reach + 1), np.full(len(first), -1)
    same_left = np.zeros(len(first), np.int64)  # class of the bytes in front, as far as looked at
    for back in range(reach + 1):
        if back:
            _, same_left = np.unique(same_left * 256 + before[:, back - 1], return_inverse=True)
        fits = np.flatnonzero((left_size >= back) & (suffix_size >= length - back))
        if not len(fits):
            continue
        same_right = np.cumsum(order[:, 2] < length - back)
        _, cell = np.unique(same_right[fits] * (len(first) + 1) + same_left[fits], return_inverse=True)
        again = fits[np.bincount(cell, owners[first[fits]])[cell] > 1]
        least[again], most[again] = np.minimum(least[again], back), back
    span = np.empty((len(first), 2), np.int64)
    span[first] = np.stack([most, length - least], axis=1)
    span = np.repeat(span, owners, axis=0)
    keys = np.concatenate([np.frombuffer(r["keys"], np.int64) for r in rows])
    at = np.concatenate([np.frombuffer(r["positions"], np.int64) for r in rows])
    hit = span[:, 0] >= 0
    return pa.table({"key": keys[hit], "start": (at - span[:, 0])[hit], "stop": (at + span[:, 1])[hit]})


def _repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """``key, positions``: anchors of ``texts`` (``key, text``) whose window hash occurs again."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2_000_000):
                text, position, hashed = find_anchors(part.column("text").cast(pa.binary()).to_pylist(), length)
                short = (hashed >> np.uint64(32)).astype(np.uint32).view(np.int32)  # some meet by chance; merging tells
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(text)), pa.array(position, pa.int32()), pa.array(short)],
                                                 names=["key", "position", "hash"])

    found = texts.mapInArrow(anchors, "key bigint, position int, hash int")
    again = found.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    return join_by_key(found, again, "hash", "n", ["key", "position"]).groupBy("key").agg(F.collect_set("position").alias("positions"))


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``key, start, stop`` (bytes): spans around the ``positions`` of ``texts`` made of strings that occur again."""
    size = length // 2
    suffixes = texts.agg(F.sum(F.size("positions"))).first()[0] or 0
    parts = max(8, math.ceil(suffixes / SUFFIXES_PER_RUN))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
        owners = 0
        for batch in batches:
            for i in range(batch.num_rows):
                text, key = batch.column("text")[i].as_py().encode(), batch.column("key")[i].as_py()
                for p in batch.column("positions")[i].as_py():
                    held.setdefault((text[p:p + length], text[max(0, p - length + size):p]), []).append((key, p))
                    owners += 1
                if owners > SUFFIXES_PER_RUN:
                    yield from _pack(held, size, parts)
                    held, owners = {}, 0
        yield from _pack(held, size, parts)

    return (texts.select("key", "text", "positions").mapInArrow(runs, RUN).repartition(parts, "part").groupBy("part")
            .applyInArrow(lambda table: _repeats(table, length), "key bigint, start bigint, stop bigint"))


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 200, return_text: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the table.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: the size of the UTF-8 text, bytes and
    maximal runs removed, and the hash of what is left; with ``return_text`` also those bytes, ``kept``.
    Strings never cross texts, may overlap, and are judged on the input. A null text counts as empty; ids
    may be null or repeat.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Texts that share this hash by chance also share anchors, which does no harm; spans go by the row written below.
    keyed = keyed.withColumn("hashed", F.xxhash64("doc_id", "text"))
    # Only texts that may hold repeats are carried on; the results of the others are known here.
    path = f"{shared_root(docs.sparkSession)}/repeats-{uuid.uuid4()}"
    carried = F.col("text") if return_text else F.when(F.col("positions").isNotNull(), F.col("text"))
    anchors = _repeated_anchors(keyed.select(F.col("hashed").alias("key"), "text"), length).withColumnRenamed("key", "hashed")
    (keyed.join(anchors, "hashed", "left")
     .select(F.monotonically_increasing_id().alias("key"), "doc_id", "positions", carried.alias("text"), F.octet_length("text").cast("bigint").alias("n_bytes"),
             F.sha2("text", 256).alias("sha")).write.option("compression", "zstd").parquet(path))
    texts = docs.sparkSession.read.parquet(path)
    spans = (_repeated_spans(texts.where("positions is not null"), length).groupBy("key")
             .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for row in part.select(["text", "spans", "n_bytes", "sha"]).to_pylist():
                    data, kept, at, runs = (row["text"] or "").encode(), [], 0, 0
                    for span in row["spans"] or ():
                        if not runs or span["start"] > at:
                            kept.append(data[at:span["start"]])
                            runs += 1
                        at = max(at, span["stop"])
                    kept = b"".join([*kept, data[at:]])
                    rows.append((row["n_bytes"], len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest() if runs else row["sha"], kept))
                columns = [pa.array(c) for c in zip(*rows, strict=True)][:5 if return_text else 4]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType)] + T.StructType.fromDDL(
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * return_text).fields)
    names = schema.names
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans", "n_bytes", "sha").mapInArrow(cut, schema)

"""Token ids of documents as flat binary files, for training jobs that read documents by position.

A file holds the ids of its documents in a row, two or four bytes each, and behind them the places where
documents end. Those ascend, so they are kept in Elias-Fano form: about two bits a document more than the
logarithm of the mean document length, in place of eight bytes, and any one of them can be looked up without
reading the others. Document ids are kept in the same form.

Spark deals the documents over tasks in ascending order of their ids. Each task writes its files under new
names and reports them; the report, written as a table when the job commits, says which files count. Files of
a task that was lost are in no report.
"""

from __future__ import annotations

import functools
import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import text_slices
from tripmart.llm.pieces import read_file

SHARD_BYTES = 128 << 20
SHARD_DOCUMENTS = 1 << 20
KNOWN_WORDS = 1_000_000  # of up to KNOWN_LENGTH characters, kept with their ids in each Python process
KNOWN_LENGTH = 40
READ_BYTES = 8_000_000
MARKS = (".", ",", ";", ":", "!", "?")
MAGIC = b"TOKIDS1\n"
FOOTER = struct.Struct("<QQQQB7x8s")  # documents, null ids, bytes of ends, bytes of document ids, bytes an id, magic


class Ascending:
    """A non-decreasing sequence of 64-bit whole numbers in Elias-Fano form.

    The low bits of every number stand in a row. The high parts are a bit string in which number ``i`` sets
    bit ``i + high part``; the place of every 256th set bit is kept, so that one number is found by counting
    on from there.
    """

    HEADER = struct.Struct("<QqQB7x")  # numbers, first number, bytes of the high part, low bits
    STEP = 256

    def __init__(self, data: bytes) -> None:
        self.size, self.first, high, self.bits = self.HEADER.unpack_from(data)
        at = self.HEADER.size
        self.places = np.frombuffer(data, np.uint32, -(-self.size // self.STEP), at)
        at += self.places.nbytes
        self.high = np.frombuffer(data, np.uint8, high, at)
        self.low = np.frombuffer(data, np.uint8, -(-self.size * self.bits // 8), at + high)

    @classmethod
    def pack(cls, values: np.ndarray) -> bytes:
        """The bytes of a sequence; ``values`` must not descend."""
        values = np.asarray(values, np.int64)
        size, first = len(values), int(values[0]) if len(values) else 0
        above = values.view(np.uint64) - np.uint64(first & (1 << 64) - 1)
        top = int(above[-1]) if size else 0
        bits = max(0, (top // size).bit_length() - 1) if size else 0
        places = (above >> np.uint64(bits)).astype(np.int64) + np.arange(size)
        high = np.zeros(int(places[-1]) + 1 if size else 0, np.uint8)
        high[places] = 1
        low = (above[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        high = np.packbits(high, bitorder="little")
        return (cls.HEADER.pack(size, first, len(high), bits) + places[::cls.STEP].astype(np.uint32).tobytes()
                + high.tobytes() + np.packbits(low.ravel(), bitorder="little").tobytes())

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        start = int(self.places[i // self.STEP])
        left, byte = i % self.STEP, start // 8
        skip = start % 8  # bits of the first byte that belong to earlier numbers
        while True:
            found = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little")[skip:])
            if left < len(found):
                break
            left, byte, skip = left - len(found), byte + 64, 0
        place = byte * 8 + skip + int(found[left])
        at = i * self.bits
        low = int.from_bytes(self.low[at // 8:(at + self.bits + 7) // 8].tobytes(), "little") >> at % 8
        return self.first + ((place - i) << self.bits | low & (1 << self.bits) - 1)

    def to_array(self) -> np.ndarray:
        """All numbers."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.size]
        above = (places - np.arange(self.size)).astype(np.uint64) << np.uint64(self.bits)
        low = np.unpackbits(self.low, count=self.size * self.bits, bitorder="little").reshape(self.size, self.bits)
        for bit in range(self.bits):
            above |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return (above + np.uint64(self.first & (1 << 64) - 1)).view(np.int64)


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer: str, end_id: int) -> "Encoder":
    return Encoder(tokenizer, end_id)


class Encoder:
    """Turns texts into the bytes of their token ids, each followed by ``end_id``; one per Python process.

    Tokenizers that drop white space encode words on their own. Then each distinct word is encoded once and
    kept, with a bound on how many; words are handed over many to a string, with NUL between them.
    """

    def __init__(self, tokenizer: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        size = max(self.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
        self.type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.type).tobytes()
        self.known: dict[str, bytes] = {}
        nul = self._ids(["\0"])[0]
        self.nul = nul[0] if len(nul) == 1 else None
        spec = json.loads(tokenizer)
        self.by_word = _drops_white_space(spec) and self.nul is not None
        self.lower_case = '"Lowercase"' in json.dumps(spec["normalizer"])
        # Runs of letters and runs of marks are words of their own.
        pattern = json.dumps(spec["pre_tokenizer"], ensure_ascii=False)
        self.marks_apart = r"|[\\p{L}]+|" in pattern and r"|[^\\s\\p{L}\\p{N}]+" in pattern

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _bytes(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, self.type).tobytes() for ids in self._ids(texts)]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Keep the ids of new words; those of words too long or odd to keep are returned.

        Where capitals and marks do not change a word's ids, only its plain form is encoded.
        """
        odd = [w for w in words if "\0" in w or len(w) > KNOWN_LENGTH]
        forms = {}
        for word in words.difference(odd):
            stem, mark = (word[:-1], word[-1]) if self.marks_apart and word[-1:] in MARKS and word[-2:-1].isalpha() else (word, "")
            forms[word] = stem.lower() if self.lower_case and stem.isascii() and "<" not in stem else stem, mark
        new = list({part for form in forms.values() for part in form}.difference(self.known))
        joined = [" \0 ".join(new[i:i + 50]) + " \0" for i in range(0, len(new), 50)]
        flat = np.fromiter((i for ids in self._ids(joined) for i in ids), self.type)
        ends = np.flatnonzero(flat == self.nul) * self.type.itemsize
        data, start, found = flat.tobytes(), 0, {}
        for part, end in zip(new, ends.tolist(), strict=True):
            found[part] = data[start:end]
            start = end + self.type.itemsize
        for word, (stem, mark) in forms.items():
            ids = found[stem] if stem in found else self.known[stem]
            self.known[word] = ids + (found[mark] if mark in found else self.known[mark]) if mark else ids
        return dict(zip(odd, self._bytes(odd), strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [ids + self.end for ids in self._bytes(texts)]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        distinct = set().union(*split)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:  # start afresh with the words at hand
            self.known, new = {}, distinct
        rare = self._learn(new)
        if not rare:
            return [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]
        return [b"".join([rare[w] if w in rare else self.known[w] for w in words]) + self.end for words in split]


def _drops_white_space(spec: dict) -> bool:
    """True if a tokenizer file's first splitting step throws away all white space, so that words stand alone."""
    step = spec.get("pre_tokenizer") or {}
    step = (step.get("pretokenizers") or [{}])[0] if step.get("type") == "Sequence" else step
    return step.get("type") == "WhitespaceSplit" or (
        step.get("type") == "Split" and step.get("behavior") == "Removed" and bool(step.get("invert"))
        and "\\s" in (pattern := step["pattern"].get("Regex", "")) and "|\\s" not in pattern and " " not in pattern)


def _folder(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path of a folder that every executor reaches under ``uri``."""
    if "://" in uri:
        return arrow_fs.FileSystem.from_uri(uri)
    return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")


class _Shard:
    """One token file being written."""

    def __init__(self, files: arrow_fs.FileSystem, folder: str, width: int) -> None:
        self.name, self.width = f"{uuid.uuid4().hex}.ids", width
        self.out = files.open_output_stream(f"{folder}/{self.name}")
        self.sizes: list[int] = []
        self.doc_ids: list[int | None] = []
        self.bytes = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.doc_ids.append(doc_id)
        self.sizes.append(len(ids) // self.width)
        self.bytes += len(ids)

    def close(self) -> tuple[str, int, int]:
        """Write ends and document ids; returns name, documents and ids."""
        ends = Ascending.pack(np.cumsum(self.sizes, dtype=np.int64))
        known = [i for i in self.doc_ids if i is not None]
        doc_ids = Ascending.pack(np.array(known, np.int64))
        self.out.write(ends + doc_ids + FOOTER.pack(len(self.sizes), len(self.sizes) - len(known), len(ends), len(doc_ids),
                                                    self.width, MAGIC))
        self.out.close()
        return self.name, len(self.sizes), self.bytes // self.width


class TokenFile:
    """One written token file, opened for reading."""

    def __init__(self, uri: str) -> None:
        files, path = _folder(uri)
        self.file = files.open_input_file(path)
        end = self.file.size() - FOOTER.size
        self.documents, self.null_ids, ends, doc_ids, self.width, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end))
        if magic != MAGIC:
            raise ValueError(f"{uri} is no token file")
        index = self.file.read_at(ends + doc_ids, end - ends - doc_ids)
        self.ends, self.doc_ids = Ascending(index[:ends]), Ascending(index[ends:])

    def __len__(self) -> int:
        return self.documents

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the whole file."""
        data = self.file.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}")

    def __getitem__(self, i: int) -> np.ndarray:
        """Ids of document ``i``, its end id included."""
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])

    def doc_id_array(self) -> pa.Array:
        return pa.concat_arrays([pa.nulls(self.null_ids, pa.int64()), pa.array(self.doc_ids.to_array())])


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, text: str = "text",
                      doc_id: str = "doc_id", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode every whole text and write the ids, in ascending order of whole-number ``doc_id``, below ``folder``.

    ``folder`` must be new and reachable by all executors; ``tokenizer_path`` is a file of the ``tokenizers``
    library. No special tokens are added but ``end_id`` behind every document. Null texts count as empty.
    Documents without an id come first, equal ids are ordered by a hash of their text, and an empty table gives
    no files. Other columns are ignored. Returns the report of the files: ``part, place, file, documents, ids``.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_file(docs, tokenizer_path).decode())  # one vocabulary file

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value, end_id)
        files, path = _folder(f"{folder}/ids")
        files.create_dir(path, recursive=True)
        part, shard, done = TaskContext.get().partitionId(), None, []
        for batch in batches:
            for piece in text_slices(batch, "text", READ_BYTES // 2):
                ids = encoder([t or "" for t in piece.column("text").to_pylist()])
                for i, coded in zip(piece.column("doc_id").to_pylist(), ids, strict=True):
                    if shard and (shard.bytes + len(coded) > shard_bytes or len(shard.sizes) >= SHARD_DOCUMENTS):
                        done.append(shard.close())
                        shard = None
                    shard = shard or _Shard(files, path, encoder.type.itemsize)
                    shard.add(i, coded)
        if shard:
            done.append(shard.close())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "place": k, "file": f"{folder}/ids/{name}", "documents": n, "ids": size}
             for k, (name, n, size) in enumerate(done)],
            pa.schema([("part", pa.int32()), ("place", pa.int32()), ("file", pa.string()), ("documents", pa.int64()),
                       ("ids", pa.int64())]))

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    # The hash lets many documents with one id spread over tasks, and fixes their order.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    report = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "part int, place int, file string, documents bigint, ids bigint")
    report.write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, token_ids``.

    ``start`` counts the ids of all documents before this one. ``token_ids`` are little-endian unsigned 32-bit
    numbers, as one binary value. Every file is read by one task, a few megabytes at a time.
    """
    report = spark.read.parquet(f"{folder}/report")
    # One row per file.
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = report.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["file"])
                ends, doc_ids = file.ends.to_array(), file.doc_id_array()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                at = 0
                while at < len(file):
                    stop = max(at + 1, int(np.searchsorted(ends, starts[at] + READ_BYTES // 4, side="right")))
                    data = file.ids(int(starts[at]), int(ends[stop - 1])).astype("<u4")
                    offsets = np.append(starts[at:stop], ends[stop - 1]) - starts[at]
                    cuts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.slice(at, stop - at), pa.array(starts[at:stop] + row["start"]), pa.array(np.diff(offsets)),
                         pa.array(cuts, pa.binary())], schema=schema)
                    at = stop

    files = max(1, report.count())
    return placed.repartition(files, "file").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")

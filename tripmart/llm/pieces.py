"""SentencePiece models run by the ``tokenizers`` library: encode and decode whole document tables.

The model file is a protocol buffer. :func:`read_model` parses the parts that fix the tokenization,
:func:`build_tokenizer` rebuilds them as a ``tokenizers`` pipeline, and :func:`encode` runs it over
Arrow batches inside Spark tasks, several threads per batch. Tasks compare words of their own data with
the SentencePiece library and stop the job if one id differs.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.batches import add_columns

MARK = "▁"  # stands for a blank in pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
WORD = re.compile(" *[^ ]+| +$")  # words start at a blank; runs of blanks belong to the word after them


@dataclass
class PieceModel:
    """What a model file says about its pieces and its text normalisation."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    algorithm: int = UNIGRAM
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True
    escape_whitespaces: bool = True

    @property
    def unk_id(self) -> int:
        return self.kinds.index(UNKNOWN)

    @property
    def byte_fallback(self) -> bool:
        return BYTE in self.kinds

    @property
    def words_apart(self) -> bool:
        """True if no piece reaches over the start of a word, so that words can be encoded one by one."""
        return not any(a != MARK and b == MARK for p in self.pieces for a, b in zip(p, p[1:], strict=False))

    @property
    def keeps_text(self) -> bool:
        """True if normalisation only marks blanks, so that decoding gives back every text."""
        return not (self.charsmap or self.remove_extra_whitespaces) and self.escape_whitespaces


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of one protocol buffer message; nested messages stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            b = data[at]
            at += 1
            value |= (b & 127) << shift
            shift += 7
            if b < 128:
                return value

    while at < len(data):
        key = varint()
        number, wire = key >> 3, key & 7
        if wire == 0:
            yield number, varint()
        else:
            size = varint() if wire == 2 else {1: 8, 5: 4}[wire]
            yield number, data[at:at + size]
            at += size


def read_model(data: bytes) -> PieceModel:
    """Parse a SentencePiece model file."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append(piece.get(1, b"").decode())
            model.scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
            model.kinds.append(piece.get(3, NORMAL))
        elif number == 2:
            model.algorithm = dict(_fields(value)).get(3, UNIGRAM)
        elif number == 3:
            spec = dict(_fields(value))
            model.charsmap = spec.get(2, b"")
            model.add_dummy_prefix = bool(spec.get(3, 1))
            model.remove_extra_whitespaces = bool(spec.get(4, 1))
            model.escape_whitespaces = bool(spec.get(5, 1))
    if model.algorithm not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model


def _merges(model: PieceModel, vocab: dict[str, int]) -> list[tuple[str, str]]:
    """Pairs that BPE joins, best merged piece first: every split of a piece into two pieces."""
    found = []
    for piece, kind, score in zip(model.pieces, model.kinds, model.scores, strict=True):
        if kind == NORMAL:
            found += [(-score, i, piece[:i], piece[i:]) for i in range(1, len(piece))
                      if piece[:i] in vocab and piece[i:] in vocab]
    return [(left, right) for *_, left, right in sorted(found, key=lambda x: x[:2])]


def build_tokenizer(model: PieceModel, remembered: int = 10_000):
    """A ``tokenizers.Tokenizer`` with the model's normaliser, blanks, scores and byte fallback.

    It keeps the ids of up to ``remembered`` strings between blanks.
    """
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    vocab = {p: i for i, p in enumerate(model.pieces)}
    if model.algorithm == BPE:
        # Control pieces are no text: a document that spells "<s>" gets the pieces of those characters.
        core = models.BPE(vocab=vocab, merges=_merges(model, vocab), unk_token=model.pieces[model.unk_id],
                          fuse_unk=True, byte_fallback=model.byte_fallback, cache_capacity=remembered)
    else:
        core = models.Unigram(list(zip(model.pieces, model.scores, strict=True)), unk_id=model.unk_id,
                              byte_fallback=model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if model.words_apart:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*|[^{MARK}]+"), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
        + ([decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else []))
    return tokenizer


def read_file(df: DataFrame, path: str) -> bytes:
    """A model file's bytes: a local path of the driver, or any URI that Spark can read."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(df.sparkSession.read.format("binaryFile").load(path).select("content").first()[0])


class Encoder:
    """Encodes lists of texts; one per task.

    Where the model allows it, each distinct word of a list is encoded once: words are joined by NUL
    characters, a few to a string, and every document's ids are gathered from those of its words.
    """

    WORDS_PER_STRING = 20

    def __init__(self, data: bytes, audit_every: int = 16) -> None:
        import sentencepiece

        self.model = read_model(data)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.audit_every = audit_every
        self.by_word = (self.model.words_apart and self.model.keeps_text and self.model.byte_fallback
                        and self.model.add_dummy_prefix)
        if self.by_word:
            self.end = self.model.pieces.index("<0x00>")
            self.word_tokenizer = build_tokenizer(self.model, remembered=0)  # its strings of many words never recur
            self.word_tokenizer.normalizer = self.word_tokenizer.pre_tokenizer = None

    @functools.cached_property
    def tokenizer(self):
        """Encodes whole texts, where words cannot be encoded one by one."""
        return build_tokenizer(self.model)

    def _audit(self, texts: list[str], ids: list[list[int]]) -> None:
        if self.reference.encode(texts, num_threads=1) != ids:
            raise ValueError("the rebuilt tokenizer and the SentencePiece library disagree")

    def _direct(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        if not self.by_word or any("\0" in t for t in texts):
            ids = self._direct(texts)
            self._audit(texts[::self.audit_every], ids[::self.audit_every])
            return (np.fromiter((i for row in ids for i in row), np.int32),
                    np.fromiter(map(len, ids), np.int64, len(ids)))
        words, counts = [], []
        for t in texts:
            found = WORD.findall(" " + t) if t else []
            words += found
            counts.append(len(found))
        coded = pa.array(words, pa.string()).dictionary_encode()
        distinct, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        step = self.WORDS_PER_STRING
        joined = ["\0".join(distinct[i:i + step]) + "\0" for i in range(0, len(distinct), step)]
        found = [e.ids for e in self.word_tokenizer.encode_batch_fast(
            [j.replace(" ", MARK) for j in joined], add_special_tokens=False)]
        # The library adds the blank that every word here starts with.
        self._audit([j[1:] for j in joined[::self.audit_every]], found[::self.audit_every])
        flat = np.fromiter((i for row in found for i in row), np.int32)
        ends = np.flatnonzero(flat == self.end)
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
        ids, sizes = _gather(flat, starts, ends - starts, code)
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        return ids, np.diff(bounds)


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``code`` of ``flat`` in a row, and their sizes."""
    n = sizes[code]
    shift = np.repeat(starts[code] - (np.cumsum(n) - n), n)
    return flat[shift + np.arange(len(shift))], n


def encode(docs: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None,
           threads: int = 2, audit_every: int = 16) -> DataFrame:
    """Token ids of every whole text.

    Adds ``token_ids array<int>`` and ``n_tokens bigint`` to ``docs``, or to its columns ``keep``; input
    columns of those names are replaced. A null text has null ids and 0 tokens, an empty one an empty
    array. ``threads`` are the tokenizer's threads in each task; every ``audit_every``-th string it
    encodes is checked against the SentencePiece library, and a difference fails the job.
    """
    data = read_file(docs, model_path)

    def compute() -> Callable[[list], list[pa.Array]]:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        encoder = Encoder(data, audit_every)

        def columns(texts: list) -> list[pa.Array]:
            ids, sizes = encoder([t or "" for t in texts])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            missing = pa.array([t is None for t in texts])
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()), mask=missing),
                    pa.array(sizes, pa.int64())]

        return columns

    return add_columns(docs, "token_ids array<int>, n_tokens bigint", compute, text, keep)


def decode(encoded: DataFrame, model_path: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Texts of token ids: replaces or adds column ``text``; null ids give a null text.

    Ids outside the vocabulary fail the job.
    """
    data = read_file(encoded, model_path)
    kept = [c for c in encoded.columns if c.lower() != text.lower()]
    schema = encoded.select(*kept).schema.add(text, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = read_model(data)
        tokenizer = build_tokenizer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = part.column(ids).to_pylist()
                if any(i is None or not 0 <= i < len(model.pieces) for row in rows for i in row or ()):
                    raise ValueError("a token id is not in the model's vocabulary")
                texts = tokenizer.decode_batch([row or [] for row in rows], skip_special_tokens=False)
                texts = [None if row is None else t for row, t in zip(rows, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [pa.array(texts, pa.string())],
                                                 names=schema.names)

    return encoded.mapInArrow(run, schema)

"""Secrets in text: known credential patterns, and random strings by character Markov models.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Other long
strings are scored by two first-order character models, one of random strings and one of ordinary
identifiers; those far likelier under the first count as secrets too.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import random
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import add_columns, text_slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
ALPHABETS = (string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-",
             string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits, string.hexdigits[:16])

Span = tuple[int, int, int]  # start, index of the kind, end (exclusive), in code points


def base_spans(text: str) -> list[Span]:
    """Spans that the patterns find, per kind leftmost first and not overlapping."""
    return sorted([(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
                  + [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
                  + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _transitions(strings: list[str]) -> np.ndarray:
    """How often each ASCII character follows each other one; character 0 stands before the first."""
    codes = np.frombuffer("".join("\0" + s for s in strings).encode("ascii"), np.uint8).astype(np.int64)
    pairs = (codes[:-1] * 128 + codes[1:])[codes[1:] > 0]
    return np.bincount(pairs, minlength=128 * 128)


def train(docs: DataFrame, text: str = "text", max_docs: int = 20_000, random_strings: int = 50_000) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each character after each other one.

    Ordinary samples are the words of about ``max_docs`` documents (all, if fewer; chosen by a hash of
    the text) outside the spans of :func:`base_spans`. Random samples are ``random_strings`` strings drawn with a fixed
    seed from the alphabets that keys are written in, and the values inside those spans.
    """
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    share = min(1.0, max_docs / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * 128 * 128, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ordinary, secret = [], []
                for t in part.column("text").to_pylist():
                    at = 0
                    for start, _, end in base_spans(t):
                        ordinary += WORD.findall(t[at:start]) if start > at else []
                        secret += WORD.findall(t[start:end])[-1:]
                        at = max(at, end)
                    ordinary += WORD.findall(t[at:] if at else t)
                total += np.concatenate([_transitions(ordinary), _transitions(secret)])
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    counts = np.zeros(2 * 128 * 128)
    # At most 2 x 128 x 128 sums, whatever the number of documents.
    summed = chosen.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    ordinary, secret = counts.reshape(2, 128, 128)
    draw = random.Random(1)
    secret = secret + _transitions(["".join(draw.choices(ALPHABETS[i % len(ALPHABETS)], k=32))
                                    for i in range(random_strings)]).reshape(128, 128)
    log = []
    for c in (secret, ordinary):  # rare transitions lean on how common the second character is
        common = (c.sum(axis=0) + 0.5) / (c.sum() + 64)
        log.append(np.log((c + 5 * common) / (c.sum(axis=1, keepdims=True) + 5)))
    return log[0] - log[1]


def random_score(value: str, ratio: np.ndarray) -> float:
    """Mean log-likelihood ratio per character of an ASCII string: above 0 it looks random."""
    codes = np.frombuffer(("\0" + value).encode("ascii"), np.uint8)
    return float(ratio[codes[:-1], codes[1:]].mean())


def find_spans(text: str, ratio: np.ndarray, threshold: float) -> list[Span]:
    """Base spans, and long strings outside them that mix letters and digits and look random."""
    spans = base_spans(text)
    starts = [s for s, _, _ in spans]
    reach = list(itertools.accumulate((e for *_, e in spans), max, initial=0))  # furthest end of the first spans
    found = []
    for m in LONG_STRING.finditer(text):
        value = m[0]
        if (any(map(str.isdigit, value)) and any(map(str.isalpha, value))
                and reach[bisect.bisect_left(starts, m.end())] <= m.start()
                and random_score(value, ratio) > threshold):
            found.append((m.start(), 3, m.end()))
    return sorted(spans + found)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, ratio: np.ndarray, text: str = "text", keep: list[str] | None = None,
         threshold: float = 1.0) -> DataFrame:
    """Where every whole text holds secrets.

    Adds to ``docs``, or to its columns ``keep`` (input columns of these names are replaced):
    ``n_assign``, ``n_access``, ``n_hex`` and ``n_random`` bigint; ``base_sha256``, the hash of the pattern
    spans written like ``spans``; ``spans``, all spans as ``kind:start:end`` in code points, by start and
    then kind, joined by commas. A null text counts as empty. ``threshold`` is the mean log-likelihood
    ratio per character above which a string is random.
    """
    def compute() -> Callable[[list], list[pa.Array]]:
        def columns(texts: list) -> list[pa.Array]:
            found = [find_spans(t or "", ratio, threshold) for t in texts]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in found], pa.int64()) for kind in range(4)]
            base = [hashlib.sha256(_joined([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
            return [*counts, pa.array(base, pa.string()), pa.array(map(_joined, found), pa.string())]

        return columns

    return add_columns(docs, "n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, base_sha256 string, "
                             "spans string", compute, text, keep)


def redact(docs: DataFrame, ratio: np.ndarray, text: str = "text", mask: str = "[secret]",
           threshold: float = 1.0) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans become one mask.

    Null texts stay null. Other columns are untouched.
    """
    def masked(t: str | None) -> str | None:
        parts, at = [], 0
        for start, _, end in find_spans(t or "", ratio, threshold):
            if start >= at:
                parts += [t[at:start], mask]
            at = max(at, end)
        return "".join([*parts, t[at:]]) if parts else t

    return add_columns(docs, f"`{text}` string", lambda: lambda texts: [pa.array(map(masked, texts), pa.string())],
                       text).select(*docs.columns)

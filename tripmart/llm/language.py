"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting runs on Spark: tasks turn labelled texts into n-gram counts, which are summed per language and
bucket. The log-probability matrix (languages x buckets) goes to every task, which scores a batch by
looking up its n-grams' rows and adding them per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import add_columns, text_slices

BUCKETS = 1 << 15  # per n-gram length
LENGTHS = (2, 3)
MAX_LANGUAGES = 1_000
UNDETERMINED = "und"
SCORES_AT_ONCE = 2_000_000  # n-grams times languages


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code point order, and for each (n-gram length, bucket) a row with a log probability of each."""

    languages: tuple[str, ...]
    log_prob: np.ndarray  # (lengths x buckets, languages), float32


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all lower-cased character n-grams, one row per length, and where each text starts.

    Two blanks end every text, so no n-gram reaches into the next one.
    """
    codes = [np.frombuffer((t.lower() + "  ").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    starts = np.cumsum([0] + [len(c) for c in codes[:-1]])
    c = np.concatenate([*codes, np.full(max(LENGTHS), 32, np.uint32)])
    size = len(c) - max(LENGTHS)
    rows, hashed = [], np.zeros(size, np.uint32)
    for i in range(max(LENGTHS)):
        hashed = (hashed ^ c[i:i + size]) * np.uint32(2654435761)
        hashed ^= hashed >> np.uint32(15)
        if i + 1 in LENGTHS:
            rows.append((hashed & np.uint32(BUCKETS - 1)).astype(np.int32) + len(rows) * BUCKETS)
    return np.stack(rows), starts


def train(docs: DataFrame, text: str = "text", lang: str = "lang", max_docs: int = 20_000) -> LanguageModel:
    """Fit on rows whose text and language are not null.

    Of a language with more than ``max_docs`` rows about that many are used, chosen by a hash of the text, so a
    rerun learns the same model; rarer languages are learned from all their rows. Without any labelled row the
    model knows no language.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    known = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(known) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = sorted(known)
    limits = docs.sparkSession.createDataFrame([(name, int(min(1.0, max_docs / n) * (1 << 40))) for name, n in known.items()],
                                               "lang string, below bigint")
    chosen = (labelled.join(F.broadcast(limits), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("below"))
              .select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * len(LENGTHS) * BUCKETS, np.int64)
        code = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            for part in text_slices(batch, "text"):
                buckets, starts = ngram_buckets(part.column("text").to_pylist())
                of = np.repeat([code[x] for x in part.column("lang").to_pylist()],
                               np.diff([*starts, buckets.shape[1]])) * (len(LENGTHS) * BUCKETS)
                for row in buckets:
                    total += np.bincount(row + of, minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    counts = np.zeros(len(languages) * len(LENGTHS) * BUCKETS)
    # At most languages x buckets sums, whatever the number of documents.
    summed = chosen.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    counts = counts.reshape(len(languages), len(LENGTHS), BUCKETS) + 0.5
    log_prob = np.log(counts / counts.sum(axis=2, keepdims=True)).reshape(len(languages), len(LENGTHS) * BUCKETS)
    return LanguageModel(tuple(languages), np.ascontiguousarray(log_prob.T, np.float32))


def _sum_rows(log_prob: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the n-grams' rows for each text, a bounded number of n-grams at a time."""
    total = np.zeros((len(starts), log_prob.shape[1]))
    step = max(1, SCORES_AT_ONCE // log_prob.shape[1])
    for at in range(0, buckets.shape[1], step):
        first = np.searchsorted(starts, at, side="right") - 1  # the text that holds n-gram ``at``
        cuts = starts[first + 1:np.searchsorted(starts, at + step)] - at
        for row in buckets[:, at:at + step]:
            total[first:first + len(cuts) + 1] += np.add.reduceat(log_prob[row], [0, *cuts], axis=0, dtype=np.float64)
    return total


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The likeliest language of every whole text.

    Adds ``lang_pred string`` and ``score double`` (its posterior probability, languages being equally
    likely beforehand) to ``docs``, or to its columns ``keep``; input columns of those names are replaced.
    Texts that are null or hold no letter are ``und`` with score 0. Ties go to the first language in code
    point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x buckets, bounded by MAX_LANGUAGES

    def compute() -> Callable[[list], list[pa.Array]]:
        languages, log_prob = shared.value.languages, shared.value.log_prob

        def columns(texts: list) -> list[pa.Array]:
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            rows = [i for i, t in enumerate(texts) if t and languages and any(map(str.isalpha, t))]
            if rows:
                buckets, starts = ngram_buckets([texts[i] for i in rows])
                total = _sum_rows(log_prob, buckets, starts)
                best = total.argmax(axis=1)
                scores[rows] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                for i, b in zip(rows, best, strict=True):
                    names[i] = languages[b]
            return [pa.array(names, pa.string()), pa.array(scores)]

        return columns

    return add_columns(docs, "lang_pred string, score double", compute, text, keep)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, fixed by their id, that language models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))

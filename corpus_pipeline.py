"""Prepare a document table for training a language model, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps, written as Parquet
below the session's shared folder before the next stage starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import language, mixing, pieces, secrets, simhash
from tripmart.llm.jobs import piece_model
from tripmart.sources.storage import shared_root
from tripmart.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and texts without a letter."""
    model = language.train(docs.where(~language.held_out()))
    if not model.languages:  # nothing is labelled: every text with a letter is in the one language there is
        model = language.LanguageModel(("any",), np.zeros((len(language.LENGTHS) * language.BUCKETS, 1), np.float32))
    rows = docs.select(F.struct("*").alias("row"), "text")  # names in ``docs`` cannot clash with the prediction's
    found = language.predict(rows, model, keep=["row"])
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets by a mask; every document stays."""
    return secrets.redact(docs, secrets.train(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mix the sources to their target weights; documents of small sources may repeat."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return pieces.encode(docs, piece_model(), keep=["doc_id", "source"])


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``source_dir``."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, source_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{step}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

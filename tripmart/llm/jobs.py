"""Corpus jobs over a folder of Parquet tables; each takes ``(spark, source_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import language, licenses, mixing, near_vectors, neighbours, pieces, secrets, simhash, suffixes, token_counts, token_files
from tripmart.sources.storage import shared_root
from tripmart.sources.tables import read_table


def piece_model() -> str:
    """The SentencePiece model in the folder that $TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_encode_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece token ids of every document."""
    return pieces.encode(read_table(spark, source_dir, "documents"), piece_model(), keep=["doc_id"])


def run_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unigram token and word counts of every document."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), piece_model(), keep=["doc_id"])


def run_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    model = language.train(docs.where(~language.held_out()))
    return (language.predict(docs, model, keep=["doc_id"])
            .select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score"))


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = read_table(spark, source_dir, "documents")
    return secrets.scan(docs, secrets.train(docs), keep=["doc_id"])


def run_mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes of every document."""
    return mixing.mix_plan(read_table(spark, source_dir, "documents")).drop("copies")


def run_simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def run_license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document, with their licence family."""
    docs = read_table(spark, source_dir, "documents")
    return licenses.scan(docs, licenses.train(docs))


def run_near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_vectors.near_duplicates(read_table(spark, source_dir, "embeddings"))


def run_remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    return suffixes.remove_repeats(read_table(spark, source_dir, "documents"), return_text=False)


def run_write_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files; where each document lies in them, and a checksum."""
    folder = f"{shared_root(spark)}/token-files-{uuid.uuid4()}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, source_dir, "documents"), tokenizer, folder, end_id=1)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))

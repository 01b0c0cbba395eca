"""Token files: exact round trips through the written files, and their index by itself."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.llm.token_files import Ascending, TokenFile, read_token_files, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
DRAW = random.Random(6)
# Made up for the tests: no text, blanks, other scripts, NUL, special tokens spelled out, very long words, capitals.
TEXTS = [None, "", " \n ", "It's 12 o'clock...", "tab\there\r\nand  there", "日本語　テキスト", "é É İ Σας", "a\0b \0 c", "x<|endoftext|>y",
         "z" * 5_000, " ".join("".join(DRAW.choices("abcdeE.,'1é", k=DRAW.randint(1, 12))) for _ in range(20_000)), "same", "same"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-2**63, 2**63 - 1), max_size=700))
def test_ascending_numbers_come_back(values):
    values.sort()
    packed = Ascending(Ascending.pack(np.array(values, np.int64)))
    assert packed.to_array().tolist() == values
    assert [packed[i] for i in range(len(packed))] == values


def test_places_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2_000, 100_000))
    assert len(Ascending.pack(ends)) < 100_000 * 13 / 8  # 8 bytes each as 64-bit numbers


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_give_back_the_ids_of_every_document(spark, scratch, name):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, name)
    ids = [None, 9, -3, 2**40, 5, 8, 7, 6, 4, 3, 2, 1, 1]
    docs = spark.createDataFrame(list(zip(ids, TEXTS, ["x"] * 13)), "doc_id bigint, text string, N_TOKENS string").repartition(5)
    report = write_token_files(docs, path, f"{scratch}/files", 1, shard_bytes=2_000)
    assert report.agg(F.sum("documents")).first()[0] == len(TEXTS) and report.count() > 3
    found = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    order = sorted(range(13), key=lambda i: (ids[i] is not None, ids[i] or 0))
    assert [r.doc_id for r in found] == [ids[i] for i in order]
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, i in zip(found, order, strict=True):
        own = np.frombuffer(row.token_ids, "<u4").tolist()
        assert own == [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(own))
        start += len(own)
    first = report.where("documents > 1").first()
    file = TokenFile(first.file)
    assert np.concatenate([file[i] for i in range(len(file))]).tolist() == file.ids(0, first.ids).tolist()


def test_no_documents_give_no_files(spark, scratch):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert write_token_files(none, os.path.join(FOLDER, "word_bpe_49k.json"), f"{scratch}/files", 1).count() == 0
    assert read_token_files(spark, f"{scratch}/files").count() == 0

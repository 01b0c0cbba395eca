"""Odd tables through the corpus operators: clashing names, missing ids, empty tables, long texts; and the whole pipeline."""

import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tripmart.llm import hot_keys, language, licenses, mixing, near_vectors, neighbours, secrets, simhash

DRAW = random.Random(9)
WORDS = ["".join(DRAW.choices("abcdefghij", k=DRAW.randint(2, 9))) for _ in range(300)]


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


def test_mix_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, prose(5), "ab"[i % 2], i, i) for i in range(20)],
                                 "doc_id bigint, text string, source string, _id int, _copies int")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


def test_words_taken_follow_the_queues(spark):
    """Serves documents one by one, each when its source's served share of its target is lowest."""
    rows = [(i, prose(DRAW.randint(1, 9)), s) for i, s in enumerate("a" * 40 + "b" * 30 + "c" * 5)]
    plan = {r.doc_id: r for r in mixing.mix_plan(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    turns = {r.i: r.turn for r in spark.createDataFrame([(i,) for i, *_ in rows], "i bigint").selectExpr("i", "xxhash64(7, i) AS turn").collect()}
    finish, served = [], Counter()
    for repeat in range(3):
        for i, text, source in sorted(rows, key=lambda r: turns[r[0]]):
            served[source] += len(text.split())
            finish.append((served[source] / plan[i].target, turns[i], i, len(text.split())))
    taken, spent = Counter(), 0
    for _, _, i, size in sorted(finish):
        if spent + size > sum(len(t.split()) for _, t, _ in rows):
            break
        spent += size
        taken[i] += size
    assert taken == Counter({i: r.taken for i, r in plan.items() if r.taken})


def test_language_scores_do_not_depend_on_the_piece_size(spark, monkeypatch):
    texts = [prose(DRAW.randint(1, 300)) for _ in range(20)]
    buckets, starts = language.ngram_buckets(texts)
    log_prob = np.random.default_rng(1).normal(size=(len(language.LENGTHS) * language.BUCKETS, 5)).astype(np.float32)
    whole = sum(np.add.reduceat(log_prob[row], starts, axis=0, dtype=np.float64) for row in buckets)
    monkeypatch.setattr(language, "SCORES_AT_ONCE", 35)
    assert np.allclose(language._sum_rows(log_prob, buckets, starts), whole)


def test_random_strings_beside_patterns():
    """Credentials are drawn at random for the test; long texts take time in step with their length."""
    ratio = np.ones((128, 128))
    hexes = ["".join(DRAW.choices("0123456789abcdef", k=24)) for _ in range(20_000)]
    keys = ["".join(DRAW.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24)) + "1A" for _ in range(200)]
    mixed = DRAW.sample(hexes[:200] + keys, 400)
    text = "".join(DRAW.choice([" ", "/", "token="]) + x for x in mixed)
    base = secrets.base_spans(text)
    expected = [(m.start(), 3, m.end()) for m in secrets.LONG_STRING.finditer(text)
                if any(map(str.isdigit, m[0])) and any(map(str.isalpha, m[0])) and not any(s < m.end() and m.start() < e for s, _, e in base)]
    assert expected and secrets.find_spans(text, ratio, 0.5) == sorted(base + expected)
    start = time.perf_counter()
    assert len(secrets.find_spans(" ".join(hexes), ratio, 0.5)) == len(hexes)
    assert time.perf_counter() - start < 5


def test_fingerprints_follow_the_majority_of_shingles(spark):
    texts = [prose(DRAW.randint(1, 40)).upper() for _ in range(15)] + ["one", "\t\n", None, "a b c d a b c d a b"]
    found = {r.doc_id: r.fingerprint for r in simhash.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i] == f"{bits:016x}"


def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark):
    rows = spark.range(3_000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS k")
    facts = rows.groupBy("k").count().where("k % 5 = 0").selectExpr("k", "count AS n", "k + 1 AS more").checkpoint()
    joined = hot_keys.join_by_key(rows, facts, "k", "n", ["id"])
    assert joined.columns == ["k", "id", "more"]
    assert sorted(map(tuple, joined.collect())) == sorted((k, i, k + 1) for i in range(3_000) for k in [i if i % 3 else 0] if k % 5 == 0)
    assert hot_keys.join_by_key(rows, facts.where("false"), "k", "n", ["id"]).count() == 0


def test_index_is_cut_more_finely_where_neighbours_are_close():
    draw = np.random.default_rng(3)
    even = draw.standard_normal((4_000, 32))
    grouped = even[:200].repeat(20, axis=0) + 0.05 * draw.standard_normal((4_000, 32))
    functions = [neighbours.finest(rows, radius, 2, 0.8).projections.shape[1] for rows, radius in ((even, 5.0), (grouped, 0.5))]
    assert functions[0] < functions[1]


def test_vectors_without_an_id_take_no_part(spark):
    rows = [(i, [1.0, i / 50]) for i in range(40)] + [(None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert {r.vec_id for r in near_vectors.near_duplicates(table).collect()} >= set(range(40))
    assert neighbours.nearest(table, table.where("vec_id = 0 or vec_id is null")).count() == 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert secrets.scan(docs, secrets.train(docs)).count() == 0
    assert near_vectors.near_duplicates(vectors).count() == neighbours.nearest(vectors, vectors).count() == 0
    some = spark.createDataFrame([(i, prose(30)) for i in range(50)], "doc_id bigint, text string")
    assert licenses.scan(docs, licenses.train(some)).count() == 0


@pytest.mark.parametrize("clash", ["row", "doc_doc_id"])
def test_whole_pipeline(spark, scratch, clash):
    # Made up for the test: copies, a key, texts in no language, columns named like those in use.
    key = "AKIA" + "".join(DRAW.choices("ABCDEFGHIJ", k=16))
    long = prose(200)
    rows = [(i, prose(60), "xx", "ab"[i % 2], 1, i) for i in range(30)] + [(40, long, "xx", "a", 1, 1), (41, long, None, None, 1, 1),
                                                                       (42, f"{prose(50)} {key}", "xx", "b", 1, 1), (43, "5 + 5", "xx", "a", 1, 1),
                                                                       (44, None, None, "a", 1, 1)]
    spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, id int, {clash} int").write.parquet(
        f"{scratch}/documents.parquet")
    found = Counter(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect())
    assert found.keys() <= set(range(43)) - {41} and len(found) > 20
    assert max(found.values()) <= 3
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    assert not docs.where("doc_id = 42").transform(lambda d: corpus_pipeline.mask_secrets(spark, d, "")).where(f"text like '%{key}%'").count()

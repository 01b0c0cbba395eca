"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest

from tripmart.llm import hard_negatives

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute_force(rows, is_anchor):
    rows = sorted(rows)
    ids, labels, vectors = np.array([r[0] for r in rows]), [r[1] for r in rows], np.floor(np.array([r[2] for r in rows]) * 256)
    found = []
    for i in np.flatnonzero([is_anchor(v) for v in ids]):
        scores = (vectors @ vectors[i]).astype(int)
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            hard = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            found += [(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("small_lists", [False, True])
def test_equals_comparing_all_rows(spark, monkeypatch, small_lists):
    if small_lists:  # several lists, blocks and first looks, as on large tables
        for name, value in (("MEMBERS", 7), ("CANDIDATES", 100), ("STEP", 16), ("MEMBERS_AT_ONCE", 3), ("FIRST_LOOK", 200)):
            monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = [(i, "abc"[int(draw.integers(3))], (centres[i % 6] + 0.3 * draw.normal(size=8)).tolist()) for i in range(600)]
    rows += [(1_000 + i, "abc"[i % 3], rows[0][2]) for i in range(60)]  # many copies of one vector
    rows += [(2_000 + i, "a", [0.0] * 8) for i in range(3)] + [(2_010, "lone", [1.0] * 8)]
    odd = [(3_000, None, rows[0][2]), (3_010, "a", None), (3_020, "a", [None] * 8), (3_030, "a", [float("nan")] * 8), (3_040, "a", [1.0]),
           (None, "a", rows[0][2]), (3_050, "a", [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id bigint, label string, embedding array<double>, SCORE int")
    usable = hard_negatives.integer_vectors(table)
    found = hard_negatives.mine(usable, usable.where("vec_id % 10 = 0"))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_no_rows_or_no_anchors(spark):
    table = spark.createDataFrame([(1, 0, [1.0])], "vec_id bigint, label int, embedding array<double>")
    rows = hard_negatives.integer_vectors(table)
    assert hard_negatives.mine(rows, rows.where("false")).count() == 0
    assert hard_negatives.mine(rows, rows).count() == 0
    none = hard_negatives.integer_vectors(table.where("false"))
    assert hard_negatives.mine(none, none).columns == COLUMNS

"""Exact percentiles by bounded narrowing agree with a brute-force nearest rank."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tripmart.operators.reports import exact_percentiles


def nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[math.ceil(p * len(ordered) / 100) - 1]


@pytest.mark.parametrize("fanout", [8, 1024])
def test_matches_brute_force(spark, fanout):
    rng = random.Random(7)
    rows = [("hot", rng.randint(-500, 50_000)) for _ in range(3000)]
    rows += [("small", rng.choice([5, 5, 7])) for _ in range(11)]
    rows += [("single", 42), ("wide", -10**9), ("wide", 10**9), ("wide", 0)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    counts = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    got = {r.k: (r.trips, r.p50, r.p90, r.p99) for r in exact_percentiles(counts, "k", "v", (50, 90, 99), fanout)
           .collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    want = {k: (len(v), nearest_rank(v, 50), nearest_rank(v, 90), nearest_rank(v, 99)) for k, v in groups.items()}
    assert got == want

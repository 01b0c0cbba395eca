"""Approximate aggregates stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.operators import approximate
from tripmart.plans.stages import Context


@pytest.fixture(scope="module")
def fact(spark):
    return Context.of(spark, data_dir("sf0.01")).fact()


def test_distinct_dropoffs_within_five_percent(fact):
    est = approximate.approx_distinct_dropoffs_by_zone(fact)
    exact = fact.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL").groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("do_location_id").alias("d"))
    rows = est.join(exact, "pu_location_id").collect()
    assert all(r.trips == r.n for r in rows)
    errors = [abs(r.dropoff_zones - r.d) / r.d for r in rows]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, v, q, eps):
    n = len(values)
    below = sum(x < v for x in values)
    at_or_below = sum(x <= v for x in values)
    return v in values and below <= (q + eps) * n and at_or_below >= (q - eps) * n


def test_route_medians_within_rank_error(fact):
    est = {(r.pu_location_id, r.do_location_id): r.median_distance
           for r in approximate.approx_route_median_distance(fact).collect()}
    groups = {}
    for r in fact.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND trip_distance IS NOT NULL") \
            .select("pu_location_id", "do_location_id", F.col("trip_distance").cast("double").alias("d")).collect():
        groups.setdefault((r.pu_location_id, r.do_location_id), []).append(r.d)
    assert set(groups) == set(est)
    assert all(_rank_ok(v, est[k], 0.5, 0.01) for k, v in groups.items())


def test_borough_quantiles_within_rank_error(spark, fact):
    ctx = Context.of(spark, data_dir("sf0.01"))
    zones, boroughs = ctx.table("zones"), ctx.table("boroughs")
    est = approximate.approx_fare_quantiles_by_borough(fact, zones, boroughs).collect()
    zb = zones.join(boroughs.withColumnRenamed("name", "borough"), "borough_id").select("zone_id", "borough")
    vals = {}
    for r in fact.join(zb, fact.pu_location_id == zb.zone_id).select("borough", "total_amount").collect():
        vals.setdefault(r.borough, []).append(float(r.total_amount))
    for r in est:
        v = vals[r.borough]
        assert r.trips == len(v)
        for q, x in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(v, x, q, 0.01)


def test_top_routes_within_bounds(fact):
    routes = fact.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
    n = routes.count()
    exact = {(r.pu_location_id, r.do_location_id): r["count"]
             for r in routes.groupBy("pu_location_id", "do_location_id").count().collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    got = approximate.approx_top_routes(fact).collect()
    assert len(got) == 20
    e = 0.001 * n
    for r in got:
        key = (r.pu_location_id, r.do_location_id)
        assert abs(r.trips_estimate - exact[key]) <= e and exact[key] >= kth - 2 * e
    returned = {(r.pu_location_id, r.do_location_id) for r in got}
    assert all(k in returned for k, c in exact.items() if c > kth + 2 * e)

"""Plan shape: lookups broadcast, filters and columns pushed to the scan, no Python UDFs."""

import pytest

from tests.conftest import data_dir
from tripmart.operators import quality, reports
from tripmart.operators.warehouse import trip_reasons
from tripmart.plans.stages import Context


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ctx(spark):
    return Context.of(spark, data_dir("sf0.01"))


def test_fact_checks_broadcast_every_code_table(ctx):
    p = plan(trip_reasons(ctx.silver(), ctx.codes()))
    assert p.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in p


def test_no_python_in_report_plans(ctx):
    fact, zones, boroughs = ctx.fact(), ctx.table("zones"), ctx.table("boroughs")
    for df in [reports.borough_volume_report(fact, zones, boroughs), reports.fare_density(fact),
               reports.fare_quantiles_by_borough(fact, zones, boroughs), reports.route_distance_stats(fact),
               quality.raw_quality_summary(ctx.table("taxi_trips"), zones, ctx.table("vendor_codes"))]:
        p = plan(df)
        assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_route_filter_and_columns_reach_the_scan(ctx):
    p = plan(reports.single_route_trips(ctx.fact(), 132, 79))
    assert "PushedFilters: [IsNotNull(pu_location_id), IsNotNull(do_location_id), EqualTo(pu_location_id,132)" in p
    scan = plan(reports.hourly_volume_report(ctx.fact()))
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in scan


def test_borough_report_aggregates_before_joining_names(ctx):
    p = plan(reports.borough_volume_report(ctx.fact(), ctx.table("zones"), ctx.table("boroughs")))
    assert p.count("HashAggregate") >= 4 and "BroadcastHashJoin" in p


def test_spread_only_repartitions_narrow_inputs(spark):
    from tripmart.operators.sizing import spread

    slots = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=slots * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == slots


def test_lookups_are_broadcast_only_within_both_limits(spark):
    from tripmart.operators.sizing import key_set, small_side

    trips = spark.range(50)
    names = spark.createDataFrame([(i, "x" * 1_000) for i in range(20)], "id bigint, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limits, sent in [({}, True), ({"max_rows": 19}, False), ({"max_bytes": 19_000}, False), ({"max_bytes": 21_000}, True)]:
            assert ("BroadcastHashJoin" in plan(trips.join(small_side(names, **limits), "id"))) == sent
        assert "BroadcastHashJoin" in plan(trips.join(key_set(names, "id", max_bytes=1_000), "id"))  # only the key counts
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

"""Fare model: stable split, quality, reload, growth curve, acceptance and pricing."""

import math
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.model import _split_memory_mb, deal_rows, fare_pipeline, fit_fare_model, growth_curve, rmse_of, split_rows, training_rows, with_estimate
from tripmart.plans.batch import read_model_metrics
from tripmart.schemas import TRAINING_COLUMNS
from tripmart.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(spark):
    return training_rows(clean_trips(read_table(spark, data_dir("sf0.01"), "taxi_trips"))).cache()


@pytest.fixture(scope="module")
def small_model(spark, rows):
    split = split_rows(rows)
    return fit_fare_model(split.where(~F.col("is_test")).drop("is_test"), num_trees=8, max_depth=6)


def test_split_is_stable_and_about_a_fifth(rows):
    a = {tuple(r) for r in split_rows(rows.repartition(3)).collect()}
    b = {tuple(r) for r in split_rows(rows.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b
    n = rows.count()
    share = split_rows(rows).where("is_test").count() / n
    bound = 0.01 if n >= 10_000 else 3 * math.sqrt(0.16 / n)
    assert abs(share - 0.2) <= bound


def test_identical_rows_fall_on_one_side(spark, rows):
    twice = rows.limit(50).unionAll(rows.limit(50))
    sides = split_rows(twice).groupBy(*rows.columns).agg(F.countDistinct("is_test").alias("k"))
    assert sides.where("k > 1").count() == 0


def test_forest_beats_the_mean_and_reloads_exactly(spark, rows, small_model, scratch):
    test = split_rows(rows).where("is_test").drop("is_test")
    rmse = rmse_of(with_estimate(small_model, test)).first()["rmse"]
    sd = test.agg(F.stddev_samp("total_amount")).first()[0]
    assert rmse < sd
    small_model.write().overwrite().save(f"{scratch}/m")
    reloaded = PipelineModel.load(f"{scratch}/m")
    a = with_estimate(small_model, test).select("prediction").collect()
    b = with_estimate(reloaded, test).select("prediction").collect()
    assert a == b


def test_tree_statistics_leave_room_for_cached_rows(spark):
    heap_mb = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() / 2**20
    uncounted = heap_mb * (1 - float(spark.conf.get("spark.memory.fraction", "0.6")))
    budget = _split_memory_mb(spark)
    # A bin holds four numbers, of which the forest's budget counts three. 32 MiB is the least it can work with.
    assert budget == 32 or budget * 4 / 3 * spark.sparkContext.defaultParallelism <= uncounted / 2
    assert not fare_pipeline().getStages()[-1].getCacheNodeIds()


def test_tree_statistics_follow_the_executors_not_the_driver(spark):
    sc = spark.sparkContext
    conf = {"spark.executor.memory": "2g", "spark.executor.cores": "4"}
    cluster = SimpleNamespace(master="local-cluster[3,4,2048]", getConf=lambda: conf, defaultParallelism=12, _jvm=sc._jvm)
    assert _split_memory_mb(SimpleNamespace(sparkContext=cluster)) == 64
    conf["spark.executor.memory"] = "100g"  # room for more is left to cached rows
    assert _split_memory_mb(SimpleNamespace(sparkContext=cluster)) == 64


def test_training_partitions_do_not_grow_with_the_table(spark):
    def sizes(n):
        rows = deal_rows(spark.range(0, n, 1, 2), most=100)
        return [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]

    for n in (2_000, 8_000):
        assert sum(sizes(n)) == n and max(sizes(n)) <= 110


def test_every_task_slot_gets_as_many_training_partitions(spark):
    slots = spark.sparkContext.defaultParallelism
    for n in (1, 100 * slots + 1, 250 * slots):
        assert deal_rows(spark.range(n), most=100).rdd.getNumPartitions() % slots == 0


def test_few_trees_grow_at_a_time_and_all_count(spark, rows):
    model = fit_fare_model(rows, num_trees=12, max_depth=3)
    forests = [stage for stage in model.stages if isinstance(stage, RandomForestRegressionModel)]
    assert [f.getNumTrees for f in forests] == [6, 6]
    trees = [tree for f in forests for tree in f.trees]
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in trees}) == 12  # no two saw the same sample
    row = model.stages[0].transform(rows.limit(1)).first()
    mean = sum(tree.predict(row.features) for tree in trees) / 12
    scored = with_estimate(model, spark.createDataFrame([row]).drop("features"))
    assert scored.columns == [*TRAINING_COLUMNS, "prediction"]
    assert math.isclose(scored.first().prediction, mean, rel_tol=1e-9)


def test_similar_trips_follow_each_other_in_training(rows):
    dealt = deal_rows(rows.select(*TRAINING_COLUMNS)).withColumn("part", F.spark_partition_id()).collect()
    assert sorted(tuple(r)[:-1] for r in dealt) == sorted(tuple(r) for r in rows.select(*TRAINING_COLUMNS).collect())
    assert all(tuple(a) <= tuple(b) for a, b in zip(dealt, dealt[1:]) if a.part == b.part)


def test_growth_curve_ends_at_the_forest_error(spark, rows, small_model):
    test = split_rows(rows).where("is_test").drop("is_test")
    curve = {r.trees: r.rmse for r in growth_curve(small_model, test).collect()}
    assert sorted(curve) == list(range(1, 9))
    full = rmse_of(with_estimate(small_model, test)).first()["rmse"]
    assert math.isclose(curve[8], full, rel_tol=1e-9)


def test_missing_metrics_read_as_not_available(spark, scratch):
    m = read_model_metrics(spark, f"{scratch}/nothing").first()
    assert m.rmse is None and m.rmse_label == "N/A"

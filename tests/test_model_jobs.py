"""Model jobs agree with each other on one trained, stored forest."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.plans import batch


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def test_training_report_and_holdout_agree(spark, source):
    trained = batch.run_train_fare_model(spark, source).first()
    count = batch.run_training_row_count(spark, source).first()["rows"]
    assert trained.train_rows + trained.test_rows == count
    holdout = batch.run_holdout_rmse(spark, source).first()
    assert holdout.test_rows == trained.test_rows
    assert math.isclose(holdout.rmse, trained.rmse, rel_tol=1e-9)
    curve = {r.trees: r.rmse for r in batch.run_forest_growth_curve(spark, source).collect()}
    assert sorted(curve) == list(range(1, 51))
    assert math.isclose(curve[50], trained.rmse, rel_tol=1e-9)
    metrics = batch.run_model_metrics(spark, source).first()
    assert math.isclose(metrics.rmse, trained.rmse, rel_tol=1e-12) and metrics.rmse_label.endswith(" $")


def test_scores_residuals_and_reload(spark, source):
    scored = batch.run_score_training_rows(spark, source)
    assert scored.count() == batch.run_training_rows(spark, source).count()
    assert scored.where(F.col("residual") != F.col("total_amount") - F.col("estimate")).count() == 0
    same_features = scored.groupBy(
        "trip_distance", "pu_location_id", "do_location_id", "passenger_count", "pickup_hour", "pickup_day_of_week"
    ).agg(F.countDistinct("estimate").alias("k"))
    assert same_features.where("k > 1").count() == 0
    reload = batch.run_model_reload_check(spark, source)
    assert reload.count() > 0 and reload.where(~F.col("same")).count() == 0


def test_priced_tables_keep_every_request(spark, source):
    fares = batch.run_predict_fares(spark, source, "2026-01-20 09:00:00")
    assert fares.count() == batch.run_request_features(spark, source).count()
    assert fares.where("reason IS NULL AND estimate IS NULL").count() == 0
    assert fares.where("reason IS NOT NULL AND estimate IS NOT NULL").count() == 0
    quotes = batch.run_quote_trips(spark, source, "2026-01-20 09:00:00")
    assert quotes.count() == spark.read.parquet(f"{source}/quote_requests.parquet").count()
    bad = quotes.where("(estimate IS NULL) <> (label IS NULL) OR (reason IS NULL) <> (estimate IS NOT NULL)")
    assert bad.count() == 0
    labels = quotes.where("label IS NOT NULL").select("estimate", "label").collect()
    assert all(r.label == f"{r.estimate:.2f} $" for r in labels)
    checks = batch.run_model_acceptance(spark, source, "2026-01-20 09:00:00").collect()
    assert all(r.passed for r in checks) and len(checks) == 4

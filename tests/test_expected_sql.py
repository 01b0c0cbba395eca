"""Every job with expected-result SQL returns exactly what DuckDB returns on the same tables."""

import pytest

from tests.conftest import data_dir
from tests.oracle import diff, duck, rows_of_duck, rows_of_spark, same_rows
from tripmart.operators import  model, warehouse
from tripmart.plans import batch


def test_fact_matches_expected_sql_apart_from_ids(spark):
    source = data_dir("sf0.01")
    fact = batch.run_load_trip_fact(spark, source)
    assert fact.select("trip_id").distinct().count() == fact.count()
    assert fact.where("trip_id IS NULL").count() == 0
    got = rows_of_spark(fact.drop("trip_id"), 6)
    want = rows_of_duck(duck(source), warehouse.with_fact("SELECT * FROM fact"), 6)
    assert same_rows(got, want), diff(got, want)


def test_land_raw_copies_every_row(spark):
    source = data_dir("sf0.01")
    got = rows_of_spark(batch.run_land_raw_trips(spark, source), 6)
    want = rows_of_duck(duck(source), "SELECT * FROM taxi_trips", 6)
    assert got == want


AS_OF = "2026-01-20 09:15:30"

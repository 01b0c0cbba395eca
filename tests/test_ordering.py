"""Reports whose row order is part of the result, and the source schema report."""

import pytest

from tests.conftest import data_dir
from tripmart.operators.model import ModelMissingError, load_fare_model
from tripmart.plans import batch


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


def test_boroughs_busiest_first(spark, source):
    rows = [(r.borough, r.trips) for r in batch.run_borough_volume_report(spark, source).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_hours_in_order(spark, source):
    hours = [r.hour for r in batch.run_hourly_volume_report(spark, source).collect()]
    assert hours == sorted(hours) and len(set(hours)) == len(hours)


def test_zones_by_name_positions(spark, source):
    rows = sorted(batch.run_zones_by_name(spark, source).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    named = [(r.name, r.zone_id) for r in rows if r.name is not None]
    assert named == sorted(named)
    assert all(r.name is None for r in rows[len(named):])


def test_busiest_routes_ranked(spark, source):
    rows = sorted(batch.run_busiest_routes(spark, source).collect(), key=lambda r: r.rank)
    assert [r.rank for r in rows] == list(range(1, 21))
    keys = [(-r.trips, r.pu_location_id, r.do_location_id) for r in rows]
    assert keys == sorted(keys)


def test_source_schema_report(spark, source):
    rows = batch.run_raw_schema_check(spark, source).collect()
    assert [r.position for r in rows] == list(range(1, 18)) and all(r.present for r in rows)
    types = {r.source_column: r.source_type for r in rows}
    assert types["tpep_pickup_datetime"] == "timestamp_ntz" and types["passenger_count"] == "bigint"


def test_missing_model_is_an_error(spark, scratch):
    with pytest.raises(ModelMissingError):
        load_fare_model(spark, f"{scratch}/no-model")

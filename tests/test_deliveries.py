"""Layers follow what is delivered, and a faulty delivery changes nothing."""

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tripmart.plans import batch
from tripmart.plans.fact_table import load_fact
from tripmart.plans.stages import CODE_SOURCES
from tripmart.sources.storage import Workspace


def _deliver(folder: str, rows: int, drop: str | None = None) -> None:
    os.makedirs(folder, exist_ok=True)
    for name in [*CODE_SOURCES, "taxi_trips"]:
        table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        if name == "taxi_trips":
            table = table.slice(0, rows)
            table = table.drop_columns([drop]) if drop else table
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_a_new_delivery_is_reported_on(spark, scratch):
    _deliver(scratch, 500)
    assert batch.run_land_raw_trips(spark, scratch).count() == 500
    first = sum(r.trips for r in batch.run_hourly_volume_report(spark, scratch).collect())
    same = Workspace.for_source(spark, scratch).root
    assert Workspace.for_source(spark, scratch).root == same
    _deliver(scratch, 1_500)
    assert Workspace.for_source(spark, scratch).root != same
    assert sum(r.trips for r in batch.run_hourly_volume_report(spark, scratch).collect()) > 2 * first


def test_quarantine_mode_needs_a_place_for_rejected_trips(spark, scratch):
    with pytest.raises(ValueError, match="quarantine path"):
        load_fact(spark, spark.range(1), {}, scratch, on_violation="quarantine")

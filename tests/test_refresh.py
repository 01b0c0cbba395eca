"""Month replacement, resumable loads and the full refresh."""

import os
import threading

import pytest

from tests.conftest import data_dir
from tests.oracle import rows_of_spark
from tests.rows import raw_trips
from tripmart.operators.cleaning import clean_trips
from tripmart.plans import fact_table
from tripmart.plans.fact_table import load_fact, read_fact, read_quarantine, resumable_load
from tripmart.plans.stages import CODE_SOURCES
from tripmart.sources.tables import read_table


def test_interrupted_load_resumes_to_the_uninterrupted_result(spark, scratch):
    source = data_dir("sf0.01")
    codes = {n: read_table(spark, source, n) for n in CODE_SOURCES}
    silver = clean_trips(read_table(spark, source, "taxi_trips"))
    root, rejected, files = (os.path.join(scratch, n) for n in ("fact", "rejected", "silver"))
    silver.repartition(12).write.parquet(files)
    with pytest.raises(InterruptedError):
        resumable_load(spark, files, codes, root, rejected, units=6, stop_after=2)
    with pytest.raises(InterruptedError):
        resumable_load(spark, files, codes, root, rejected, units=5, stop_after=1)
    resumed = resumable_load(spark, files, codes, root, rejected, units=6)
    again = resumable_load(spark, files, codes, root, rejected, units=6)
    whole = os.path.join(scratch, "whole")
    load_fact(spark, silver, codes, whole, os.path.join(scratch, "q"), on_violation="quarantine")
    expected = rows_of_spark(read_fact(spark, whole).drop("trip_id"))
    assert rows_of_spark(resumed.drop("trip_id")) == expected
    assert rows_of_spark(again.drop("trip_id")) == expected
    assert resumed.select("trip_id").distinct().count() == resumed.count()
    assert rows_of_spark(read_quarantine(spark, root)) == rows_of_spark(read_quarantine(spark, whole))
    clean_trips(raw_trips(spark, {})).coalesce(1).write.mode("append").parquet(files)  # a later delivery
    assert resumable_load(spark, files, codes, root, rejected).count() == again.count() + 1


def test_groups_of_files_load_at_the_same_time(spark, scratch, monkeypatch):
    files = os.path.join(scratch, "silver")
    clean_trips(raw_trips(spark, {}, {})).repartition(2).write.parquet(files)
    both = threading.Barrier(2, timeout=60)  # broken unless two loads are under way together
    monkeypatch.setattr(fact_table, "load_fact", lambda *args: both.wait())
    resumable_load(spark, files, {}, os.path.join(scratch, "fact"), os.path.join(scratch, "rejected"), units=2)

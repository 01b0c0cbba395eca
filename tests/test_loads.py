"""Warehouse loads: validation gates, quarantine, trip ids and layer replacement."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rows import code_tables, raw_trips
from tripmart.operators.cleaning import MissingColumnsError, clean_trips
from tripmart.operators.warehouse import ConstraintViolation
from tripmart.plans.fact_table import load_fact, load_history, read_fact, read_quarantine
from tripmart.plans.stages import CODE_SOURCES, clean_to_silver, land_raw, write_dimensions
from tripmart.sources.tables import read_table, table_path


def test_strict_load_writes_nothing_on_a_bad_row(spark, scratch):
    silver = clean_trips(raw_trips(spark, {}, {"VendorID": 5}))
    fact = os.path.join(scratch, "fact")
    with pytest.raises(ConstraintViolation):
        load_fact(spark, silver, code_tables(spark), fact)
    assert not os.path.exists(fact)


def test_quarantine_load_splits_rows_and_keeps_ids_increasing(spark, scratch):
    silver = clean_trips(raw_trips(spark, {}, {}, {"VendorID": 5}, {"tpep_pickup_datetime": None}))
    fact, quarantine = os.path.join(scratch, "fact"), os.path.join(scratch, "quarantine")
    first = load_fact(spark, silver, code_tables(spark), fact, quarantine, on_violation="quarantine")
    assert (first.accepted, first.rejected) == (2, 2)
    top = read_fact(spark, fact).agg(F.max("trip_id")).first()[0]
    load_fact(spark, silver, code_tables(spark), fact, quarantine, on_violation="quarantine")
    ids = [r.trip_id for r in read_fact(spark, fact).collect()]
    assert len(ids) == 4 and len(set(ids)) == 4
    assert sorted(ids)[2] > top
    assert read_quarantine(spark, fact).count() == 4


def test_fact_and_quarantine_cover_silver(spark, scratch):
    source = data_dir("sf0.01")
    codes = {n: read_table(spark, source, n) for n in CODE_SOURCES}
    silver = clean_trips(read_table(spark, source, "taxi_trips"))
    fact, quarantine = os.path.join(scratch, "fact"), os.path.join(scratch, "quarantine")
    counts = load_fact(spark, silver, codes, fact, quarantine, on_violation="quarantine")
    assert counts.accepted + counts.rejected == silver.count()
    assert read_fact(spark, fact).count() == counts.accepted
    reasons = read_quarantine(spark, fact).where(F.size("reasons") == 0).count()
    assert reasons == 0


def test_dimension_load_rejects_the_faulty_codes(spark, scratch):
    source = data_dir("sf0.01")
    codes = {n: read_table(spark, source, n) for n in CODE_SOURCES}
    with pytest.raises(ConstraintViolation):
        write_dimensions(codes, os.path.join(scratch, "strict"))
    assert not os.path.exists(os.path.join(scratch, "strict"))
    assert os.listdir(os.path.join(scratch, "strict__staging")) == []
    wh = os.path.join(scratch, "wh")
    write_dimensions(codes, wh, on_violation="quarantine")
    rejected = {(r.table_name, r.id) for r in spark.read.parquet(os.path.join(wh, "_rejected_dimensions")).collect()}
    assert rejected == {("vendor", 2), ("vendor", 6), ("taxi_zone", 217), ("taxi_zone", 199)}
    assert spark.read.parquet(os.path.join(wh, "vendor")).count() == 3


def test_landing_twice_leaves_one_copy(spark, scratch):
    source = data_dir("sf0.001")
    raw = os.path.join(scratch, "raw")
    land_raw(spark, table_path(source, "taxi_trips"), raw)
    again = land_raw(spark, table_path(source, "taxi_trips"), raw)
    assert again.count() == read_table(spark, source, "taxi_trips").count()
    assert again.schema == read_table(spark, source, "taxi_trips").schema


def test_cleaning_stops_before_writing_when_columns_are_missing(spark, scratch):
    raw = os.path.join(scratch, "raw")
    raw_trips(spark, {}).drop("payment_type").write.parquet(raw)
    silver = os.path.join(scratch, "silver")
    with pytest.raises(MissingColumnsError, match="payment_type"):
        clean_to_silver(spark, raw, silver)
    assert not os.path.exists(silver)


def test_uncommitted_load_is_never_read(spark, scratch):
    silver = clean_trips(raw_trips(spark, {}, {}))
    fact = os.path.join(scratch, "fact")
    load_fact(spark, silver, code_tables(spark), fact)
    # A load folder that no commit names, as a job that died before committing leaves it.
    read_fact(spark, fact).write.parquet(os.path.join(fact, "load=99999999999999999999-partial"))
    assert read_fact(spark, fact).count() == 2


def test_load_history_lists_each_committed_load(spark, scratch):
    fact = os.path.join(scratch, "fact")
    load_fact(spark, clean_trips(raw_trips(spark, {}, {})), code_tables(spark), fact)
    load_fact(spark, clean_trips(raw_trips(spark, {}, {}, {})), code_tables(spark), fact)
    history = sorted(load_history(spark, fact).collect(), key=lambda r: r.load)
    assert [r.rows for r in history] == [2, 3]
    assert history[0].last_trip_id < history[1].first_trip_id
    assert sum(r.rows for r in history) == read_fact(spark, fact).count()

"""Files of different months as one layer, and the comparison of a stored fact with its delivery."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import diff, duck, rows_of_duck, rows_of_spark, same_rows
from tests.rows import code_tables, raw_trips
from tripmart.operators.audit import AUDIT_FACT_SQL, audit_fact, expected_fact
from tripmart.operators.cleaning import MissingColumnsError
from tripmart.plans.backfill import backfill_raw
from tripmart.plans.stages import CODE_SOURCES
from tripmart.schemas import RAW_TRIP_COLUMNS
from tripmart.sources.tables import read_table
from tripmart.sources.versions import PublishedFolder


def write(df, folder, name):
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return path


def test_months_with_other_columns_become_one_layer(spark, scratch):
    trips = raw_trips(spark, {}, {}, {"fare_amount": float("nan"), "PULocationID": None}, {"VendorID": 2, "tip_amount": None})
    old = trips.drop("cbd_congestion_fee").withColumnRenamed("Airport_fee", "AIRPORT_FEE").withColumn("DOLocationID", F.col("DOLocationID").cast("double"))
    files = {"old": write(old.select(*reversed(old.columns)), scratch, "old"), "new": write(trips, scratch, "new")}
    layer = PublishedFolder(spark, os.path.join(scratch, "raw"))
    for _ in range(2):
        landed = backfill_raw(spark, files, layer)
        assert landed.columns == [*RAW_TRIP_COLUMNS, "source_file"] and landed.drop("source_file").schema == trips.schema
        assert rows_of_spark(landed.where("source_file = 'new'").drop("source_file")) == rows_of_spark(trips)
        same = [c for c in RAW_TRIP_COLUMNS if c != "cbd_congestion_fee"]
        assert rows_of_spark(landed.where("source_file = 'old'").select(same)) == rows_of_spark(trips.select(same))
        assert landed.where("source_file = 'old' and cbd_congestion_fee is not null").count() == 0


def test_a_faulty_file_changes_nothing(spark, scratch):
    trips, layer = raw_trips(spark, {}), PublishedFolder(spark, os.path.join(scratch, "raw"))
    good = write(trips, scratch, "good")
    backfill_raw(spark, {"good": good}, layer)
    before = layer.current()
    lacking = write(trips.drop("payment_type"), scratch, "lacking")
    with pytest.raises(MissingColumnsError, match="payment_type"):
        backfill_raw(spark, {"good": good, "lacking": lacking}, layer)
    half = write(trips.withColumn("PULocationID", F.lit(1.5)), scratch, "half")
    with pytest.raises(Exception, match="PULocationID does not fit int: 1.5"):
        backfill_raw(spark, {"good": good, "half": half}, layer)
    assert layer.current() == before


def test_missing_and_extra_rows_do_not_cancel_out(spark):
    codes = code_tables(spark)
    expected = expected_fact(raw_trips(spark, {}, {}, {"tip_amount": None}, {"tip_amount": 3.0}, {"VendorID": 5}), codes)
    stored = expected_fact(raw_trips(spark, {}, {"tip_amount": None}, {"tip_amount": None}, {"tip_amount": 4.0}), codes)
    assert [tuple(r)[1:] for r in audit_fact(expected, stored).collect()] == [(4, 4, 2, 2)]
    assert [tuple(r)[1:] for r in audit_fact(expected, expected).collect()] == [(4, 4, 0, 0)]
    assert [tuple(r)[1:] for r in audit_fact(expected, expected.where("false")).collect()] == [(4, 0, 4, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_expected_sql(spark, scale):
    source = data_dir(scale)
    expected = expected_fact(read_table(spark, source, "taxi_trips"), {n: read_table(spark, source, n) for n in CODE_SOURCES})
    faulty = "SELECT * FROM fact WHERE passenger_count IS DISTINCT FROM 1 UNION ALL SELECT * FROM fact WHERE rate_code_id = 2"
    stored = expected.where("not passenger_count <=> 1").unionByName(expected.where("rate_code_id = 2"))
    got, want = rows_of_spark(audit_fact(expected, stored)), rows_of_duck(duck(source), AUDIT_FACT_SQL.format(stored=faulty))
    assert isinstance(got, Counter) and same_rows(got, want), diff(got, want)

"""Boundary rows for cleaning, conversion, filters, lookups and column functions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.rows import BASE_TRIP, code_tables, raw_trips
from tripmart.functions.money import fare_label, fits_fact_decimal, rint_cents, to_fact_decimal
from tripmart.functions.temporal import day_name, parse_clock_time, parse_pickup_text, pickup_hour, weekday_monday0
from tripmart.operators import reports
from tripmart.operators.cleaning import MissingColumnsError, clean_trips, rename_cast, valid_trip
from tripmart.operators.model import training_rows
from tripmart.operators.warehouse import check_dimensions, to_fact_rows, trip_reasons

NAN = float("nan")


def test_distance_filter_keeps_only_positive(spark):
    df = spark.createDataFrame([(1.5,), (-0.5,), (0.0,)], "trip_distance double").withColumn(
        "total_amount", F.lit(10.0)
    )
    assert [r.trip_distance for r in valid_trip(df).collect()] == [1.5]


def test_casts_out_of_range_and_fractions(spark):
    odd = spark.createDataFrame([(3_000_000_000, 1.9), (1, NAN), (2, 2.0)], "VendorID bigint, passenger_count double")
    base = {k: v for k, v in BASE_TRIP.items() if k not in ("VendorID", "passenger_count")}
    raw = odd.withColumns({k: F.lit(v) for k, v in base.items()})
    out = rename_cast(raw).select("vendor_id", "passenger_count").collect()
    assert sorted((r.vendor_id or 0, r.passenger_count or 0) for r in out) == [(0, 1), (1, 0), (2, 2)]


@pytest.mark.parametrize("column", ["trip_distance", "total_amount"])
def test_positive_filter_keeps_small_and_nan(spark, column):
    values = [None, 0.0, -1.0, 0.004, NAN]
    silver = clean_trips(raw_trips(spark, *[{column: v} for v in values]))
    kept = sorted(str(r[column]) for r in silver.collect())
    assert kept == ["0.004", "nan"]


def test_missing_source_column_is_an_error(spark):
    raw = raw_trips(spark, {}).drop("RatecodeID", "extra")
    with pytest.raises(MissingColumnsError, match="RatecodeID, extra"):
        clean_trips(raw)


def test_decimal_conversion_rounds_half_up_and_flags_wide(spark):
    df = spark.createDataFrame([(0.004,), (1.005,), (1e8,), (NAN,), (-2.675,)], "x double")
    got = [r.d for r in df.select(to_fact_decimal(F.col("x")).alias("d")).collect()]
    assert [None if v is None else str(v) for v in got] == ["0.00", "1.01", None, None, "-2.68"]


def test_width_check_agrees_with_the_conversion_it_spares(spark):
    edge = 99_999_999.995
    sizes = [0.0, 1e8, 1e300, 99_999_999.99, edge, math.nextafter(edge, 0), math.nextafter(edge, 1e9), float("inf")]
    df = spark.createDataFrame([(x,) for x in [None, NAN, *sizes, *[-x for x in sizes]]], "x double")
    x = F.col("x")
    assert df.where(fits_fact_decimal(x) != (x.isNull() | to_fact_decimal(x).isNotNull())).count() == 0
    checked = trip_reasons(clean_trips(raw_trips(spark, {})), code_tables(spark))
    assert "decimal(10,2)" not in checked._jdf.queryExecution().optimizedPlan().toString()


def test_trip_reasons_lists_every_fault(spark):
    silver = clean_trips(raw_trips(
        spark,
        {},
        {"tpep_pickup_datetime": None},
        {"PULocationID": 999, "VendorID": 5},
        {"PULocationID": None},
        {"total_amount": NAN},
        {"fare_amount": 1e9},
    ))
    rows = trip_reasons(silver, code_tables(spark)).collect()
    reasons = sorted(tuple(r.reasons) for r in rows)
    assert reasons == sorted([
        (),
        ("null_pickup_datetime",),
        ("unknown_pickup_zone", "unknown_vendor"),
        (),
        ("null_total_amount", "too_wide_total_amount"),
        ("too_wide_fare_amount",),
    ])


def test_repeated_code_key_does_not_multiply_trips(spark):
    codes = code_tables(spark, zones=[(1, "Alder Park", 1), (1, "Alder Park Again", 1), (2, "Birch End", 2)])
    silver = clean_trips(raw_trips(spark, {}, {}))
    assert trip_reasons(silver, codes).count() == 2


def test_dimension_checks(spark):
    codes = code_tables(
        spark,
        zones=[(1, "Alder Park", 1), (1, "Alder Twice", 2), (2, None, 2), (3, "x" * 256, 1), (4, "Far", 8),
               (5, "Nowhere", None), (None, "No Key", 1)],
    )
    got = {(r.table_name, r.id, r.label): tuple(r.reasons) for r in check_dimensions(codes).collect()}
    assert got[("taxi_zone", 1, "Alder Park")] == ("repeated_key",)
    assert got[("taxi_zone", 2, None)] == ()
    assert got[("taxi_zone", 3, "x" * 256)] == ("label_too_long",)
    assert got[("taxi_zone", 4, "Far")] == ("unknown_borough",)
    assert got[("taxi_zone", 5, "Nowhere")] == ()
    assert got[("taxi_zone", None, "No Key")] == ("null_key",)
    assert got[("borough", 1, "North")] == ()


def test_null_pickup_zone_loads_but_is_not_counted(spark):
    codes = code_tables(spark)
    silver = clean_trips(raw_trips(spark, {}, {"PULocationID": None}, {"PULocationID": 3}))
    checked = trip_reasons(silver, codes)
    fact = to_fact_rows(checked.where(F.size("reasons") == 0).drop("reasons"))
    assert fact.count() == 3
    got = {r.borough: r.trips for r in reports.borough_volume_report(fact, codes["zones"], codes["boroughs"]).collect()}
    assert got == {"North": 1, "South": 1}


def _fact(spark, *changes):
    return to_fact_rows(clean_trips(raw_trips(spark, *changes)))


def test_fare_values_are_strictly_inside(spark):
    fact = _fact(spark, {"total_amount": 0.0}, {"total_amount": 0.01}, {"total_amount": 199.99},
                 {"total_amount": 200.0})
    assert sorted(float(r.v) for r in reports.fare_values(fact).collect()) == [0.01, 199.99]


def test_histogram_edges(spark):
    empty = _fact(spark, {"total_amount": 300.0})
    assert reports.fare_histogram(empty).count() == 0
    assert reports.fare_density(empty).count() == 0
    same = _fact(spark, {"total_amount": 10.0}, {"total_amount": 10.0})
    bins = reports.fare_histogram(same).where("trips > 0").collect()
    assert [(b.bin, b.trips) for b in bins] == [(25, 2)]
    assert reports.fare_density(same).count() == 0
    spread = _fact(spark, {"total_amount": 10.0}, {"total_amount": 20.0}, {"total_amount": 15.0})
    h = {r.bin: r.trips for r in reports.fare_histogram(spread).collect()}
    assert len(h) == 50 and h[49] == 1 and h[0] == 1 and h[25] == 1 and sum(h.values()) == 3


def test_training_filters(spark):
    rows = training_rows(clean_trips(raw_trips(
        spark,
        {"total_amount": 2.49}, {"total_amount": 2.5}, {"total_amount": 200.0}, {"total_amount": 200.01},
        {"trip_distance": 0.1}, {"trip_distance": 0.11}, {"trip_distance": 199.99}, {"trip_distance": 200.0},
        {"trip_distance": NAN}, {"passenger_count": None},
    )))
    got = sorted((r.total_amount, r.trip_distance) for r in rows.collect())
    assert got == sorted([(2.5, 2.0), (200.0, 2.0), (12.5, 0.11), (12.5, 199.99)])


def test_hour_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(datetime(2025, 3, 9, 2, 30),)], "ts timestamp_ntz")
        assert df.select(pickup_hour(F.col("ts"))).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weekday_and_day_name(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 26, 9),), (datetime(2026, 1, 31, 9),)], "ts timestamp_ntz")
    got = [(r.w, r.d) for r in df.select(weekday_monday0(F.col("ts")).alias("w"), day_name(F.col("ts")).alias("d"))
           .collect()]
    assert got == [(0, "Monday"), (5, "Saturday")]


def test_price_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    got = df.select(rint_cents(F.col("x")).alias("r"), fare_label(rint_cents(F.col("x"))).alias("l")).collect()
    assert [(r.r, r.l) for r in got] == [(0.12, "0.12 $"), (1.01, "1.01 $"), (2.68, "2.68 $")]


@pytest.mark.parametrize("text,expected", [
    ("2026-01-05 10:00:00", datetime(2026, 1, 5, 10)),
    ("2026-01-05T10:00:00", datetime(2026, 1, 5, 10)),
    ("2026-01-05 10:00", datetime(2026, 1, 5, 10)),
    ("  2026-01-05  ", datetime(2026, 1, 5)),
    ("2026-01-05 10:00:00.250", datetime(2026, 1, 5, 10, 0, 0, 250000)),
    ("tomorrow", None),
    ("2026-13-40 25:00:00", None),
    ("", None),
    ("01/02/2026 10:00", None),
    ("2026-02-30", None),
])
def test_pickup_text_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_pickup_text(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,seconds", [
    ("10:05", 36300), ("23:59:59", 86399), ("00:00", 0), ("25:61", None), ("noon", None), ("", None),
    ("7:05", None), (None, None),
])
def test_clock_time_parsing(spark, text, seconds):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_clock_time(F.col("t"))).first()[0] == seconds


def test_wall_clock_instants_round_trip_in_any_zone(spark):
    from tripmart.functions.temporal import instant_wall_clock, wall_clock_instant

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 1, 30, 0, 123456), datetime(1969, 12, 31, 23, 59),
                  datetime(2009, 1, 1, 0, 0)]
        df = spark.createDataFrame([(t,) for t in stamps], "ts timestamp_ntz")
        back = df.select(instant_wall_clock(wall_clock_instant(F.col("ts"))).alias("b")).collect()
        assert [r.b for r in back] == stamps
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

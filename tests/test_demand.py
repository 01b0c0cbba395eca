"""Cabs in use, forecasts of demand, and the stored demand table."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import rows_of_spark
from tests.rows import code_tables, raw_trips
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.demand import cabs_in_use, forecast_zone_demand
from tripmart.plans import batch
from tripmart.plans.demand_table import demand_totals, read_demand_table, update_demand_table
from tripmart.plans.fact_table import compact_fact, load_fact, read_fact

FACT = "trip_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def trips(spark, *times):
    at = [tuple(datetime(2025, 11, day, *clock) for day, *clock in pair) for pair in times]
    return spark.createDataFrame([(i, *pair) for i, pair in enumerate(at)], FACT)


def test_cabs_in_use_counts_touching_trips_once_and_fills_long_ones(spark):
    fact = trips(
        spark,
        ((3, 10, 0), (3, 10, 30)), ((3, 10, 30), (3, 11, 0)),  # one cab after the other, until the hour ends
        ((3, 10, 0), (3, 10, 30)),  # the first trip again
        ((4, 9, 30), (4, 12, 15)), ((4, 11, 0), (4, 11, 15)),
        ((5, 8, 0), (5, 7, 0)), ((5, 8, 0), (5, 8, 0)),  # not after the pickup
    )
    got = {(r.hour_start.day, r.hour_start.hour): (r.peak, r.average) for r in cabs_in_use(fact).collect()}
    assert got == {(3, 10): (1, 1.0), (4, 9): (1, 0.5), (4, 10): (1, 1.0), (4, 11): (2, 1.25), (4, 12): (1, 0.25)}


def test_cabs_in_use_of_no_trips_is_empty(spark):
    assert cabs_in_use(spark.createDataFrame([], FACT)).collect() == []


def test_forecast_beats_the_zone_mean(spark):
    source = data_dir("sf0.01")
    fact = batch.run_load_trip_fact(spark, source)
    start, since = datetime(2025, 11, 24), datetime(2025, 11, 1)
    rows = forecast_zone_demand(fact, str(start)).toPandas()
    seen = fact.where((F.col("pickup_datetime") >= F.lit(since)) & (F.col("pickup_datetime") < F.lit(start)) & F.col("pu_location_id").isNotNull())
    means = {r.pu_location_id: r["count"] / (23 * 24) for r in seen.groupBy("pu_location_id").count().collect()}
    assert len(rows) == 168 * len(means) == len(rows[["zone_id", "hour_start"]].drop_duplicates())
    assert (rows["forecast"] >= 0).all()
    coming = fact.where((F.col("pickup_datetime") >= F.lit(start)) & (F.col("pickup_datetime") < F.lit(start + timedelta(days=7))))
    assert rows["pickups"].sum() == coming.where(F.col("pu_location_id").isin(list(means))).count()
    flat = ((rows["zone_id"].map(means) - rows["pickups"]) ** 2).mean()
    assert ((rows["forecast"] - rows["pickups"]) ** 2).mean() < flat


def test_forecast_ignores_trips_from_its_start_on(spark):
    fact = batch.run_load_trip_fact(spark, data_dir("sf0.001"))
    start = "2025-11-17 00:00:00"
    before = fact.where(F.col("pickup_datetime") < F.lit(start).cast("timestamp_ntz"))
    columns = ["zone_id", "hour_start", "forecast"]
    assert rows_of_spark(forecast_zone_demand(fact, start).select(columns)) == rows_of_spark(forecast_zone_demand(before, start).select(columns))


def load(spark, scratch, *changes, month=None):
    load_fact(spark, clean_trips(raw_trips(spark, *changes)), code_tables(spark), f"{scratch}/fact", month=month)


def test_demand_table_follows_loads_compactions_and_replaced_months(spark, scratch):
    def check():
        table = update_demand_table(spark, f"{scratch}/fact", f"{scratch}/demand")
        assert rows_of_spark(table) == rows_of_spark(demand_totals(read_fact(spark, f"{scratch}/fact")))

    check()
    load(spark, scratch, {}, {}, {"PULocationID": None})
    check()
    load(spark, scratch, {}, {"tpep_pickup_datetime": datetime(2008, 12, 31, 23)})  # a load may reach far back
    load(spark, scratch, {"PULocationID": 3}, month="2025-11")
    check()
    assert compact_fact(spark, f"{scratch}/fact") > 0
    versions = len(os.listdir(f"{scratch}/demand/_log"))
    check()
    assert len(os.listdir(f"{scratch}/demand/_log")) == versions  # nothing new, nothing written
    load(spark, scratch, {"PULocationID": 2}, {"PULocationID": 2}, month="2025-11")
    check()
    assert read_demand_table(spark, f"{scratch}/demand").where("pu_location_id = 3").isEmpty()


def test_demand_table_survives_an_update_that_stopped(spark, scratch):
    load(spark, scratch, {}, {})
    update_demand_table(spark, f"{scratch}/fact", f"{scratch}/demand")
    # A folder that no log entry names, as an update that died before its last step leaves it.
    read_demand_table(spark, f"{scratch}/demand").write.parquet(f"{scratch}/demand/load=99999999999999999999-partial")
    load(spark, scratch, {})
    table = update_demand_table(spark, f"{scratch}/fact", f"{scratch}/demand")
    assert [r.trips for r in table.collect()] == [3]

"""A stored summary of demand that follows the fact without rescanning it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.temporal import pickup_hour
from tripmart.operators.warehouse import with_fact
from tripmart.plans.fact_table import committed_loads, new_load_folder, original_folders
from tripmart.schemas import FACT_SCHEMA
from tripmart.sources.versions import VersionLog

KEY = ["pickup_date", "pickup_hour", "pu_location_id"]
DEMAND = "pickup_date date, pickup_hour int, pu_location_id int, trips bigint, revenue decimal(20,2)"


def demand_totals(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date, hour and zone; trips without a zone have rows of their own."""
    ts = F.col("pickup_datetime")
    return fact.groupBy(F.to_date(ts).alias("pickup_date"), pickup_hour(ts).alias("pickup_hour"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))


def _stored(spark: SparkSession, state: dict) -> DataFrame:
    return spark.read.schema(DEMAND).parquet(state["folder"]) if state else spark.createDataFrame([], DEMAND)


def read_demand_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The demand table as last updated; empty before the first update."""
    return _stored(spark, VersionLog(spark, f"{table_path}/_log").latest()[1])


def update_demand_table(spark: SparkSession, fact_path: str, table_path: str) -> DataFrame:
    """Bring the demand table up to date with the fact and return it.

    Only loads not counted yet are read, and loads that the fact no longer has (of a replaced month) are taken off
    again; a compaction changes nothing. The new totals and the list of loads in them become visible in one step, so a
    run that stops early leaves the table as it was, and of two runs at once the second starts again from the
    first one's table. The table has at most one row for each hour and zone, whatever the number of trips.
    """
    log = VersionLog(spark, f"{table_path}/_log")
    while True:
        state = log.latest()[1]
        live = {folder for load in committed_loads(spark, fact_path) for folder in original_folders(load)}
        counted = set(state.get("counted", []))
        if live == counted:
            return _stored(spark, state)
        totals = _stored(spark, state)
        for folders, sign in ((live - counted, 1), (counted - live, -1)):
            if folders:
                part = demand_totals(spark.read.schema(FACT_SCHEMA).parquet(*sorted(folders)))
                totals = totals.unionByName(part.withColumns({c: F.col(c) * sign for c in ("trips", "revenue")}))
        totals = totals.groupBy(*KEY).agg(F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
        new = {"folder": new_load_folder(table_path), "counted": sorted(live)}
        totals.where("trips > 0").write.parquet(new["folder"])
        if log.update(lambda current: new if current == state else None) == new:
            return _stored(spark, new)


# Expected-result SQL (DuckDB dialect).
DEMAND_TABLE_SQL = with_fact("""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, pu_location_id,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact GROUP BY ALL
""")

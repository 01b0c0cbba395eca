"""Batch jobs, one per report, check, load or model task.

Every job takes a Spark session and the folder trips and code tables are
delivered to, and returns its result as a DataFrame. Jobs that must leave
a table behind (reports, loads, model files) write it in the source's
workspace first and return what was written.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import approximate, deliveries, demand, drift, duplicates, insights, name_suggestions, quality, reports, route_gaps, routes
from tripmart.operators.cleaning import source_schema_report
from tripmart.operators.model import growth_curve, rmse_of, score_rows, training_rows, with_estimate
from tripmart.operators.quotes import acceptance_checks, predict_fares, quote_trips, scorable_estimates
from tripmart.operators.requests import quote_request_features, request_features
from tripmart.operators.warehouse import DIMENSION_ORDER, trip_reasons
from tripmart.plans import fare_models
from tripmart.plans.fact_table import load_history, resumable_load
from tripmart.plans.refresh import MonthlyFact, full_refresh, reload_month
from tripmart.plans.stages import Context, metrics_in
from tripmart.schemas import CODE_TABLES, FACT_COLUMNS, SILVER_COLUMNS
from tripmart.sources.storage import Workspace, path_exists

# ---------------------------------------------------------------- ingestion


def run_land_raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the delivered trip file into the raw layer, replacing any previous copy."""
    return spark.read.parquet(Context.of(spark, source_dir).build_raw())


def run_raw_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 17 source columns the cleaning needs: present or not, with the file's types."""
    schema = Context.of(spark, source_dir).table("taxi_trips").schema
    return source_schema_report(spark, schema)


def run_clean_trips_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw layer, clean it and replace the silver layer; returns silver."""
    return spark.read.parquet(Context.of(spark, source_dir).build_silver())


# ---------------------------------------------------------------- warehouse


def run_load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the five code tables into the warehouse, rejected rows set aside with reasons.

    Returns the loaded rows of all five tables as (table_name, id, label, borough_id).
    """
    ctx = Context.of(spark, source_dir)
    ctx.dimensions()
    out = None
    for source in DIMENSION_ORDER:
        table, key, label, _ = CODE_TABLES[source]
        df = spark.read.parquet(ctx.ws.warehouse(table))
        borough = F.col("borough_id") if source == "zones" else F.lit(None).cast("int")
        part = df.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), F.col(label).alias("label"),
                         borough.alias("borough_id"))
        out = part if out is None else out.unionByName(part)
    return out


def run_load_trip_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver trips into the fact table (rejected rows quarantined); returns the fact."""
    return Context.of(spark, source_dir).fact()


def run_fact_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver trips the fact load rejected, with every reason each breaks."""
    return Context.of(spark, source_dir).quarantine()


def run_not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every NOT NULL warehouse column over the rows the loads would write."""
    ctx = Context.of(spark, source_dir)
    return quality.not_null_check(ctx.silver(), ctx.codes())


def run_key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the five code tables."""
    return quality.key_uniqueness_check(Context.of(spark, source_dir).codes())


def run_foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes in silver trips and zones that resolve to no row of their code table."""
    ctx = Context.of(spark, source_dir)
    return quality.foreign_key_check(ctx.silver(), ctx.codes())


def run_width_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels over their width and silver numbers that decimal(10,2) cannot hold."""
    ctx = Context.of(spark, source_dir)
    return quality.width_check(ctx.silver(), ctx.codes())


def run_raw_quality_summary(spark: SparkSession, source_dir: str, month: str = "2025-11") -> DataFrame:
    """Raw records breaking each of 13 data-quality rules."""
    ctx = Context.of(spark, source_dir)
    return quality.raw_quality_summary(ctx.raw(), ctx.table("zones"), ctx.table("vendor_codes"), month)


def run_duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw records repeat an identical record."""
    return duplicates.duplicate_report(Context.of(spark, source_dir).raw())


def run_dedup_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw records with exact repeats removed."""
    return duplicates.dedup_records(Context.of(spark, source_dir).raw())


def run_out_of_period_trips(spark: SparkSession, source_dir: str, month: str = "2025-11") -> DataFrame:
    """Raw trips whose pickup lies outside the file's month, grouped by the month they claim."""
    return deliveries.out_of_period_trips(Context.of(spark, source_dir).raw(), month)


def run_refund_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records with a negative total, by payment type, with counts, sums and shares."""
    ctx = Context.of(spark, source_dir)
    return deliveries.refund_report(ctx.raw(), ctx.table("payment_codes"))


# ---------------------------------------------------------------- reports


def _write_report(ctx: Context, name: str, df: DataFrame) -> DataFrame:
    path = ctx.ws.report(name)
    df.write.mode("overwrite").parquet(path)
    return ctx.spark.read.parquet(path)


def _fact_zones_boroughs(spark: SparkSession, source_dir: str):
    ctx = Context.of(spark, source_dir)
    return ctx, ctx.fact(), ctx.table("zones"), ctx.table("boroughs")


def run_borough_volume_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup borough, busiest first; written as a report table."""
    ctx, fact, zones, boroughs = _fact_zones_boroughs(spark, source_dir)
    out = _write_report(ctx, "borough_volume", reports.borough_volume_report(fact, zones, boroughs))
    return out.orderBy(F.desc("trips"), F.asc("borough"))


def run_hourly_volume_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per wall-clock pickup hour; written as a report table."""
    ctx = Context.of(spark, source_dir)
    return _write_report(ctx, "hourly_volume", reports.hourly_volume_report(ctx.fact())).orderBy("hour")


def run_fare_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """50-bin fare histogram; written as a report table."""
    ctx = Context.of(spark, source_dir)
    return _write_report(ctx, "fare_histogram", reports.fare_histogram(ctx.fact())).orderBy("bin")


def run_fare_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density of fares on a 200-point grid; written as a report table."""
    ctx = Context.of(spark, source_dir)
    return _write_report(ctx, "fare_density", reports.fare_density(ctx.fact())).orderBy("point")


def run_borough_hour_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per (pickup borough, hour)."""
    _, fact, zones, boroughs = _fact_zones_boroughs(spark, source_dir)
    return reports.borough_hour_counts(fact, zones, boroughs)


def run_borough_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips between pickup and drop-off boroughs."""
    _, fact, zones, boroughs = _fact_zones_boroughs(spark, source_dir)
    return reports.borough_flows(fact, zones, boroughs)


def run_payment_mix_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment types per pickup borough as counts and shares."""
    ctx, fact, zones, boroughs = _fact_zones_boroughs(spark, source_dir)
    return reports.payment_mix_by_borough(fact, zones, boroughs, ctx.table("payment_codes"))


def run_fare_quantiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile fares per pickup borough."""
    _, fact, zones, boroughs = _fact_zones_boroughs(spark, source_dir)
    return reports.fare_quantiles_by_borough(fact, zones, boroughs)


def run_zone_hour_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean fare per (pickup zone, hour)."""
    return reports.zone_hour_demand(Context.of(spark, source_dir).fact())


def run_weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean fare per (weekday, hour)."""
    return reports.weekday_hour_profile(Context.of(spark, source_dir).fact())


def run_daily_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue, mean distance and mean fare per pickup date."""
    return reports.daily_trip_summary(Context.of(spark, source_dir).fact())


def run_vendor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per vendor code."""
    return reports.vendor_summary(Context.of(spark, source_dir).fact())


def run_fare_per_mile_by_rate_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare per mile and per trip by rate code."""
    return reports.fare_per_mile_by_rate_code(Context.of(spark, source_dir).fact())


def run_airport_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips from and to each airport zone."""
    return reports.airport_trip_summary(Context.of(spark, source_dir).fact())


def run_route_distance_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shortest, longest and mean distance of every directed route."""
    return reports.route_distance_stats(Context.of(spark, source_dir).fact())


def run_route_fare_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fare and fare per mile of every directed route."""
    return reports.route_fare_stats(Context.of(spark, source_dir).fact())


def run_busiest_routes(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k busiest directed routes, ranked."""
    return reports.busiest_routes(Context.of(spark, source_dir).fact(), k)


def run_single_route_trips(spark: SparkSession, source_dir: str, pickup_zone: int = 132,
                           dropoff_zone: int = 79) -> DataFrame:
    """The fact rows of one directed route."""
    return reports.single_route_trips(Context.of(spark, source_dir).fact(), pickup_zone, dropoff_zone)


def run_approx_fare_quantiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched fare percentiles per pickup borough."""
    _, fact, zones, boroughs = _fact_zones_boroughs(spark, source_dir)
    return approximate.approx_fare_quantiles_by_borough(fact, zones, boroughs)


def run_approx_distinct_dropoffs_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct drop-off zones per pickup zone."""
    return approximate.approx_distinct_dropoffs_by_zone(Context.of(spark, source_dir).fact())


def run_approx_route_median_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched median distance per directed route."""
    return approximate.approx_route_median_distance(Context.of(spark, source_dir).fact())


def run_approx_top_routes(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k busiest directed routes in one pass."""
    return approximate.approx_top_routes(Context.of(spark, source_dir).fact(), k)


# ---------------------------------------------------------------- zones and requests


def run_zone_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """One zone id per exact zone name."""
    return routes.zone_name_map(Context.of(spark, source_dir).table("zones"))


def run_zones_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones in alphabetical pick-list order."""
    return routes.zones_by_name(Context.of(spark, source_dir).table("zones"))


def _resolved_requests(ctx: Context) -> DataFrame:
    return routes.resolve_zone_names(ctx.table("quote_requests"), routes.zone_name_map(ctx.table("zones")))


def run_resolve_zone_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone ids for the names typed in quote requests."""
    ctx = Context.of(spark, source_dir)
    return _resolved_requests(ctx).select("request_id", "pickup_zone_id", "dropoff_zone_id")


def _with_history(ctx: Context) -> DataFrame:
    return routes.attach_route_history(_resolved_requests(ctx), ctx.route_stats())


def run_route_history_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each quote request's route history, with defaults for routes never driven."""
    ctx = Context.of(spark, source_dir)
    return _with_history(ctx).select(
        "request_id", "pickup_zone_id", "dropoff_zone_id", "min_d", "max_d", "avg_d", "has_history"
    )


def run_request_features(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Fare queries parsed into model inputs with a reason for unscorable ones."""
    return request_features(Context.of(spark, source_dir).table("fare_queries"), as_of)


def run_quote_request_features(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Typed quote requests prepared for pricing."""
    return quote_request_features(_with_history(Context.of(spark, source_dir)), as_of)


# ---------------------------------------------------------------- model


def run_training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fare model's feature and label rows from silver."""
    return training_rows(Context.of(spark, source_dir).silver())


def run_training_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows the fare model trains and tests on."""
    return run_training_rows(spark, source_dir).agg(F.count(F.lit(1)).alias("rows"))


def run_train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows with a stable ``is_test`` flag (about 20% true)."""
    return Context.of(spark, source_dir).training_split()


def run_train_fare_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, measure and save the fare model; one row of train_rows, test_rows and rmse."""
    ctx = Context.of(spark, source_dir)
    s = ctx.train_summary()
    return spark.createDataFrame([(s["train_rows"], s["test_rows"], s["rmse"])],
                                 "train_rows bigint, test_rows bigint, rmse double")


def _stored_model(ctx: Context) -> PipelineModel:
    return ctx.stored_model()


def run_holdout_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE of the stored model over the test rows."""
    ctx = Context.of(spark, source_dir)
    model = _stored_model(ctx)
    test = ctx.training_split().where(F.col("is_test")).drop("is_test")
    return rmse_of(with_estimate(model, test))


def run_score_training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every training row with the stored model's estimate and residual."""
    ctx = Context.of(spark, source_dir)
    return score_rows(_stored_model(ctx), training_rows(ctx.silver()))


def read_model_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """The saved RMSE and its '5.42 $' label, or NULL and 'N/A' when none was saved."""
    if path_exists(spark, metrics_path):
        text = spark.read.option("mode", "FAILFAST").schema("rmse double").json(metrics_path)
        return text.select("rmse", F.when(F.col("rmse").isNull(), F.lit("N/A")).otherwise(
            F.format_string("%.2f $", F.bround("rmse", 2))).alias("rmse_label"))
    return spark.createDataFrame([(None, "N/A")], "rmse double, rmse_label string")


def run_model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored model's RMSE for display."""
    ctx = Context.of(spark, source_dir)
    return read_model_metrics(spark, metrics_in(ctx.model_folder()))


def run_model_reload_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimates of the in-memory model and of the same model saved and loaded back."""
    ctx = Context.of(spark, source_dir)
    model = ctx.trained()
    path = ctx.ws.scratch("reload_check_model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    queries = ctx.table("fare_queries")
    before = scorable_estimates(model, queries, "2026-01-15 12:00:00").withColumnRenamed("estimate", "estimate_before")
    after = scorable_estimates(reloaded, queries, "2026-01-15 12:00:00").withColumnRenamed("estimate", "estimate_after")
    return before.join(after, "query_id").select(
        "query_id", "estimate_before", "estimate_after",
        (F.col("estimate_before") == F.col("estimate_after")).alias("same"),
    )


def run_forest_growth_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of the forest's first t trees, t = 1..50."""
    ctx = Context.of(spark, source_dir)
    test = ctx.training_split().where(F.col("is_test")).drop("is_test")
    return growth_curve(ctx.trained(), test)


def run_model_acceptance(spark: SparkSession, source_dir: str, as_of: str | None = None,
                         fail: bool = True) -> DataFrame:
    """Sanity checks on the stored model; raises if any check fails."""
    ctx = Context.of(spark, source_dir)
    checks = acceptance_checks(spark, _stored_model(ctx), as_of)
    failed = [r["check"] for r in checks.where(~F.col("passed")).collect()]
    if failed and fail:
        raise AssertionError(f"fare model failed acceptance checks: {', '.join(failed)}")
    return checks


def run_predict_fares(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Price every fare query with the stored model."""
    ctx = Context.of(spark, source_dir)
    return predict_fares(_stored_model(ctx), ctx.table("fare_queries"), as_of)


def run_quote_trips(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Quote every typed request, from zone names to a priced answer."""
    ctx = Context.of(spark, source_dir)
    return quote_trips(_stored_model(ctx), _with_history(ctx), as_of)


def fact_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows with the reasons the fact load would give (empty list when accepted)."""
    ctx = Context.of(spark, source_dir)
    return trip_reasons(ctx.silver(), ctx.codes()).select(*SILVER_COLUMNS, "reasons")


# ---------------------------------------------------------------- whole-warehouse jobs


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every dataset from the delivered files and report row counts."""
    ctx = Context.of(spark, source_dir)
    return full_refresh(spark, source_dir, Workspace(ctx.ws.path("refresh")))


def run_reload_month_replace(spark: SparkSession, source_dir: str, month: str = "2025-11") -> DataFrame:
    """Load the trip file as one month of the fact twice; the second load replaces the first."""
    ctx = Context.of(spark, source_dir)
    root = ctx.ws.warehouse("fact_by_month")
    reload_month(spark, ctx.silver(), ctx.codes(), root, month)
    return reload_month(spark, ctx.silver(), ctx.codes(), root, month).select(*FACT_COLUMNS)


def run_restart_trip_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact in durable units; a rerun after a stop resumes with the units left."""
    ctx = Context.of(spark, source_dir)
    return resumable_load(spark, ctx.silver_path(), ctx.codes(), ctx.ws.warehouse("fact_resumable"), ctx.ws.warehouse("fact_resumable_rejected"))


# ---------------------------------------------------------------- further views


def run_trip_duration_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip durations and clock faults per pickup hour."""
    return insights.trip_duration_by_hour(Context.of(spark, source_dir).fact())


def run_tip_share_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tipping by payment type."""
    ctx = Context.of(spark, source_dir)
    return insights.tip_share_by_payment(ctx.fact(), ctx.table("payment_codes"))


def run_quote_demand_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed quote requests per resolved pickup zone."""
    ctx = Context.of(spark, source_dir)
    return insights.quote_demand_by_zone(ctx.table("quote_requests"), ctx.table("zones"))


def run_route_speed_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and top speed per directed route."""
    return insights.route_speed_stats(Context.of(spark, source_dir).fact())


def run_passenger_count_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and fares by keyed-in passenger count."""
    return insights.passenger_count_mix(Context.of(spark, source_dir).fact())


def run_store_forward_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records by vendor and store-and-forward flag."""
    return insights.store_forward_by_vendor(Context.of(spark, source_dir).raw())


def run_zone_hour_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop-offs against pickups per zone and hour of day."""
    return insights.zone_hour_balance(Context.of(spark, source_dir).fact())


def run_fare_parts_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records whose fare parts do not add up to the total, by vendor and payment type."""
    return insights.fare_parts_check(Context.of(spark, source_dir).raw())


def run_unresolved_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed zone names that fail to resolve, with how often each is used."""
    ctx = Context.of(spark, source_dir)
    return insights.unresolved_names(ctx.table("quote_requests"), ctx.table("zones"))


def run_suggest_zone_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone probably meant by each typed name that fails to resolve."""
    zones = Context.of(spark, source_dir).table("zones")
    return name_suggestions.suggest_zone_names(run_unresolved_names(spark, source_dir), routes.zone_name_map(zones))


def run_cabs_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most and average number of cabs in use at the same time, by hour."""
    return demand.cabs_in_use(Context.of(spark, source_dir).fact())


def run_forecast_zone_demand(spark: SparkSession, source_dir: str, start: str = "2025-11-24 00:00:00") -> DataFrame:
    """Expected pickups of each zone for every hour of the week from ``start``, beside the actual ones."""
    return demand.forecast_zone_demand(Context.of(spark, source_dir).fact(), start)


def run_route_gap_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances of routes never driven, along chains of driven ones."""
    return route_gaps.route_gap_distances(Context.of(spark, source_dir).route_stats())


def run_fare_query_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far fare queries differ from the trips that the fare model learned from."""
    ctx = Context.of(spark, source_dir)
    return drift.fare_query_drift(training_rows(ctx.silver()), ctx.table("fare_queries"))


def run_backtest_fare_model(spark: SparkSession, source_dir: str,
                            cutoffs: tuple[str, ...] = ("2025-11-08", "2025-11-15", "2025-11-22")) -> DataFrame:
    """Errors of models on the week after each cutoff date, fitted on the trips before it."""
    return fare_models.backtest(Context.of(spark, source_dir).silver(), cutoffs)


def run_route_fare_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price of every driven route for each weekday and hour; written as a table for look-up."""
    ctx = Context.of(spark, source_dir)
    fares = fare_models.route_fares(_stored_model(ctx), ctx.route_stats())
    return spark.read.parquet(ctx.layer("route_fares").build(fares.repartition("pu_location_id").write.parquet))


def run_fact_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per committed load of the fact, with its rows and trip id range."""
    ctx = Context.of(spark, source_dir)
    ctx.fact()
    return load_history(spark, ctx.fact_path)


def run_fact_month_history(spark: SparkSession, source_dir: str, month: str = "2025-11") -> DataFrame:
    """Every committed load of each month of the month-by-month fact, after loading the month twice."""
    run_reload_month_replace(spark, source_dir, month)
    return MonthlyFact(spark, Context.of(spark, source_dir).ws.warehouse("fact_by_month")).history()

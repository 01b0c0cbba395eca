"""The layer-building steps: land, clean, load code tables, load the fact, train.

Each step takes explicit locations, so it can run against any file system
or warehouse folder; :class:`Context` supplies workspace defaults and makes
each layer once per workspace.
"""

from __future__ import annotations

import functools
import json
import threading
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import clean_trips, require_source_columns
from tripmart.operators.model import fit_fare_model, load_fare_model, rmse_of, split_rows, training_rows, with_estimate
from tripmart.operators.sizing import spread
from tripmart.operators.reports import route_distance_stats
from tripmart.operators.warehouse import DIMENSION_ORDER, ConstraintViolation, LoadCounts, check_dimensions
from tripmart.plans.fact_table import load_fact, read_fact, read_quarantine
from tripmart.schemas import CODE_TABLES, FEATURE_COLUMNS
from tripmart.sources.storage import Workspace, path_exists, remove_own_path, write_text
from tripmart.sources.tables import read_table, table_path
from tripmart.sources.versions import PublishedFolder, VersionLog

CODE_SOURCES = ["boroughs", "zones", "vendor_codes", "payment_codes", "rate_codes"]


def land_raw(spark: SparkSession, source_path: str, raw_path: str) -> DataFrame:
    """Copy the delivered trip file into the raw layer unchanged, replacing the previous copy.

    Rows, columns, types and values are kept as delivered; only the file
    layout may change, so that a delivery of a few large row groups is
    stored as enough files for every later stage to run in parallel. A file
    that lacks a source column is refused before anything is written.
    """
    delivered = spark.read.parquet(source_path)
    require_source_columns(delivered.schema)
    spread(delivered).write.mode("overwrite").parquet(raw_path)
    return spark.read.parquet(raw_path)


def clean_to_silver(spark: SparkSession, raw_path: str, silver_path: str) -> DataFrame:
    """Read the raw layer, check its columns, clean it and replace the silver layer."""
    raw = spark.read.parquet(raw_path)
    require_source_columns(raw.schema)
    clean_trips(raw).write.mode("overwrite").parquet(silver_path)
    return spark.read.parquet(silver_path)


def write_dimensions(codes: dict[str, DataFrame], warehouse_dir: str, on_violation: str = "fail") -> DataFrame:
    """Check the five code tables and write the accepted rows as warehouse tables.

    The checks run once and are staged beside the tables. By default any
    rejected row fails the load before any warehouse table is written.
    With ``on_violation='quarantine'`` rejected rows are written, with their
    reasons, to ``_rejected_dimensions`` and the accepted rows are loaded.
    Returns the accepted rows as (table_name, id, label, borough_id).
    """
    spark = next(iter(codes.values())).sparkSession
    staged = f"{warehouse_dir}__staging/{uuid.uuid4().hex}"
    check_dimensions(codes).write.parquet(staged)
    checked = spark.read.parquet(staged)
    rejected = checked.where(F.size("reasons") > 0)
    n_bad = rejected.count()
    if n_bad and on_violation != "quarantine":
        remove_own_path(spark, staged)
        raise ConstraintViolation(f"{n_bad} code-table rows break warehouse constraints; nothing written")
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    for source in DIMENSION_ORDER:
        table, key, label, _ = CODE_TABLES[source]
        cols = [F.col("id").alias(key), F.col("label").alias(label)]
        if source == "zones":
            cols.append(F.col("borough_id"))
        accepted.where(F.col("table_name") == table).select(*cols).write.mode("overwrite").parquet(
            f"{warehouse_dir}/{table}"
        )
    rejected.write.mode("overwrite").parquet(f"{warehouse_dir}/_rejected_dimensions")
    return accepted


def clean_and_load(spark: SparkSession, raw_path: str, silver_path: str, codes: dict[str, DataFrame],
                   fact_path: str, quarantine_path: str | None = None, on_violation: str = "fail") -> LoadCounts:
    """Clean the raw layer once into silver, then load the fact from silver as written.

    Reading silver back means the fact load does not recompute the cleaning.
    """
    silver = clean_to_silver(spark, raw_path, silver_path)
    return load_fact(spark, silver, codes, fact_path, quarantine_path, on_violation)


@dataclass
class TrainResult:
    model: PipelineModel
    train_rows: int
    test_rows: int
    rmse: float


def model_in(folder: str) -> str:
    """Where a folder that holds a fare model and its metrics has the model."""
    return f"{folder}/model"


def metrics_in(folder: str) -> str:
    """Where a folder that holds a fare model and its metrics has the metrics."""
    return f"{folder}/metrics"


def train_and_save(spark: SparkSession, split: DataFrame, model_path: str, metrics_path: str,
                   **params) -> TrainResult:
    """Fit on rows with ``is_test`` false, measure RMSE on the rest, save model and metrics.

    The model is saved (replacing the previous one) only after training and
    evaluation succeed; the metrics file records the RMSE, row counts and the
    feature names in their order.
    """
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    model = fit_fare_model(train, **params)
    row = rmse_of(with_estimate(model, test)).first()
    n_train = train.count()
    result = TrainResult(model, n_train, int(row["test_rows"]), float(row["rmse"]) if row["rmse"] is not None else None)
    model.write().overwrite().save(model_path)
    metrics = {
        "rmse": result.rmse, "train_rows": result.train_rows, "test_rows": result.test_rows,
        "features": FEATURE_COLUMNS,
    }
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode("overwrite").text(
        metrics_path
    )
    return result


_BUILD_LOCK = threading.RLock()


def _one_builder(method):
    """Run a layer-building method under one process-wide lock, so a layer is built once."""
    @functools.wraps(method)
    def wrapper(self, *args, **kwargs):
        with _BUILD_LOCK:
            return method(self, *args, **kwargs)
    return wrapper


@dataclass
class Context:
    """A source folder and the workspace its layers are built in."""

    spark: SparkSession
    source_dir: str
    ws: Workspace
    _model: PipelineModel | None = field(default=None, repr=False)
    _stored: PipelineModel | None = field(default=None, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> "Context":
        ws = ws or Workspace.for_source(spark, source_dir)
        key = (spark.sparkContext.applicationId, source_dir, ws.root)
        with _BUILD_LOCK:
            if key not in _CONTEXTS:
                _CONTEXTS[key] = cls(spark, source_dir, ws)
            return _CONTEXTS[key]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def codes(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in CODE_SOURCES}

    def _done(self, name: str) -> bool:
        return path_exists(self.spark, self.ws.path("_done", name))

    def mark_done(self, name: str, payload: dict | None = None) -> None:
        """Record that layer ``name`` of this workspace is complete."""
        write_text(self.spark, self.ws.path("_done", name), json.dumps(payload or {}))

    def layer(self, name: str) -> PublishedFolder:
        """A dataset of this workspace that is rebuilt as a whole."""
        return PublishedFolder(self.spark, self.ws.path("layers", name))

    def build_raw(self) -> str:
        """Land the delivered trip file as a new raw layer."""
        return self.layer("raw").build(lambda path: land_raw(self.spark, table_path(self.source_dir, "taxi_trips"), path))

    def build_silver(self) -> str:
        """Clean the raw layer into a new silver layer."""
        raw = self.raw_path()
        return self.layer("silver").build(lambda path: clean_to_silver(self.spark, raw, path))

    @_one_builder
    def raw_path(self) -> str:
        return self.layer("raw").current() or self.build_raw()

    @_one_builder
    def silver_path(self) -> str:
        return self.layer("silver").current() or self.build_silver()

    def raw(self) -> DataFrame:
        return self.spark.read.parquet(self.raw_path())

    def silver(self) -> DataFrame:
        return self.spark.read.parquet(self.silver_path())

    @_one_builder
    def route_stats(self) -> DataFrame:
        """Distance statistics of every route in the fact, aggregated once for each state of the fact."""
        fact = self.fact()
        version, _ = VersionLog(self.spark, f"{self.fact_path}/_log").latest()
        stats = self.layer(f"route_stats_{version}")
        return self.spark.read.parquet(stats.current() or stats.build(lambda path: route_distance_stats(fact).write.parquet(path)))

    @_one_builder
    def dimensions(self) -> DataFrame:
        if not self._done("dimensions"):
            write_dimensions(self.codes(), self.ws.path("warehouse"), on_violation="quarantine")
            self.mark_done("dimensions")
        return self.spark.read.parquet(self.ws.path("warehouse", "_rejected_dimensions"))

    @property
    def fact_path(self) -> str:
        return self.ws.warehouse("fact_taxi_trips")

    @property
    def quarantine_path(self) -> str:
        return self.ws.warehouse("fact_quarantine")

    @_one_builder
    def fact(self) -> DataFrame:
        if not VersionLog(self.spark, f"{self.fact_path}/_log").latest()[1].get("loads"):
            load_fact(self.spark, self.silver(), self.codes(), self.fact_path, self.quarantine_path,
                      on_violation="quarantine", covers=["delivered"])
        return read_fact(self.spark, self.fact_path)

    def quarantine(self) -> DataFrame:
        self.fact()
        return read_quarantine(self.spark, self.fact_path)

    def training_split(self) -> DataFrame:
        return split_rows(training_rows(self.silver()))

    @_one_builder
    def model_folder(self) -> str:
        """Folder of the stored fare model and its metrics, trained and saved on first use."""
        models = self.layer("fare_model")
        folder = models.current()
        if folder is None:
            folder = models.new()
            self._model = train_and_save(self.spark, self.training_split(), model_in(folder), metrics_in(folder)).model
            models.publish(folder)
        return folder

    @_one_builder
    def trained(self) -> PipelineModel:
        """The fare model of this workspace."""
        folder = self.model_folder()
        self._model = self._model or load_fare_model(self.spark, model_in(folder))
        return self._model

    @_one_builder
    def stored_model(self) -> PipelineModel:
        """The fare model as saved in this workspace, loaded once and reused."""
        self._stored = self._stored or load_fare_model(self.spark, model_in(self.model_folder()))
        return self._stored

    def train_summary(self) -> dict:
        return json.loads(self.spark.read.text(metrics_in(self.model_folder())).first()[0])


_CONTEXTS: dict[tuple, Context] = {}

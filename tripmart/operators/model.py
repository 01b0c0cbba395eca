"""The fare model: training rows, a stable split, a random forest and its checks.

Training and scoring share one feature function, :func:`training_rows` for
trips and the request operators for quotes, so a model always sees the six
features in the same order and units.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import rint_cents
from tripmart.operators.cleaning import SILVER_TRIPS_SQL
from tripmart.functions.temporal import pickup_hour, weekday_monday0
from tripmart.schemas import FEATURE_COLUMNS, LABEL_COLUMN, TRAINING_COLUMNS

PREDICTION = "prediction"


def training_rows(silver: DataFrame, min_total: float = 2.5, max_total: float = 200.0,
                  min_distance: float = 0.1, max_distance: float = 200.0, keep: list[str] | None = None) -> DataFrame:
    """Feature and label rows from silver trips, incomplete rows and outliers dropped.

    Keeps min_total <= total <= max_total and min_distance < distance <
    max_distance, after dropping rows with NULL or NaN in any of the seven
    columns. Silver columns named in ``keep`` are passed on beside them.
    """
    ts = F.col("pickup_datetime")
    rows = silver.select(
        "trip_distance", "pu_location_id", "do_location_id", "passenger_count",
        pickup_hour(ts).alias("pickup_hour"), weekday_monday0(ts).alias("pickup_day_of_week"),
        "total_amount", *(keep or []),
    ).dropna(subset=TRAINING_COLUMNS)
    d, t = F.col("trip_distance"), F.col("total_amount")
    return rows.where(t.between(min_total, max_total) & (d > min_distance) & (d < max_distance))


def split_rows(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Add ``is_test``: a seeded hash of the row's values sends about ``test_fraction`` to test.

    The side depends only on the seed and the values, so reruns, any
    partitioning and any row order give the same split and identical rows
    fall on the same side.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in TRAINING_COLUMNS]), F.lit(10_000))
    return rows.withColumn("is_test", h < F.lit(int(round(test_fraction * 10_000))))


def _split_memory_mb(spark) -> int:
    """Per-task memory for tree-split statistics: an eighth of an executor's heap shared by its task slots, 64 MiB at most.

    Spark lets cached rows and shuffles fill 60% of the heap and does not
    count these statistics, so they must fit in the rest with room to spare.
    While they are merged they also push cached rows out to disk. 64 MiB hold
    the deepest level of one tree; more would only save a few passes.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    slots = sc.defaultParallelism  # of all executors, if the size of one is not set
    if sc.master == "local" or sc.master.startswith("local["):
        heap_mb = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1024 * 1024)
    else:
        heap_mb = sc._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsMb(conf.get("spark.executor.memory", "1g"))
        slots = int(conf.get("spark.executor.cores", str(slots))) // int(conf.get("spark.task.cpus", "1"))
    return int(max(32, min(64, heap_mb // (8 * max(1, slots)))))


def deal_rows(rows: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Deal training rows evenly over one partition per task slot, or a multiple of that if those would hold over ``most`` rows.

    With any other number some slots would run out of work in every pass over
    the rows and take whole cached partitions from other executors, which costs
    these executors memory and time. A cached row takes about 160 bytes while
    ten trees grow. Finer partitions would cost more, since each gathers and
    sends its own statistics of all tree nodes.

    Each partition is sorted: rows of similar trips follow each other and fall
    into the same tree nodes, so that each pass over them finds the statistics
    of these nodes still in the processor's cache.
    """
    slots = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(slots * max(1, math.ceil(rows.count() / (most * slots)))).sortWithinPartitions(*rows.columns)


def fare_pipeline(num_trees: int = 50, max_depth: int = 12, seed: int = 42, max_bins: int = 265,
                  max_memory_mb: int = 256) -> Pipeline:
    """VectorAssembler over the six features, then a random-forest regressor on total_amount.

    Every tree may split on every feature (``featureSubsetStrategy='all'``);
    trees differ by their bootstrap samples. ``max_bins`` allows a split between any two zones. Each
    pass over the data may gather ``max_memory_mb`` of node statistics. Rows
    find their nodes by walking the trees: cached node ids would take several
    times the memory of the rows, as every pass stores a new set for all trees.
    """
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=LABEL_COLUMN, predictionCol=PREDICTION,
        numTrees=num_trees, maxDepth=max_depth, seed=seed, maxBins=max_bins,
        featureSubsetStrategy="all", subsamplingRate=1.0, maxMemoryInMB=max_memory_mb, cacheNodeIds=False,
    )
    return Pipeline(stages=[assembler, forest])


def fit_fare_model(train: DataFrame, num_trees: int = 50, seed: int = 42, trees_at_once: int = 10, **params) -> PipelineModel:
    """Fit the fare forest on training rows, at most ``trees_at_once`` trees at a time.

    While trees grow, every row is cached with its weight in each of them: with
    all 50 trees that takes twice the memory of ten. The rows themselves wait on
    disk. The model averages over all trees, as one forest would.
    """
    rows = deal_rows(train.select(*TRAINING_COLUMNS)).persist(StorageLevel.DISK_ONLY)
    params.setdefault("max_memory_mb", _split_memory_mb(rows.sparkSession))
    groups = math.ceil(num_trees / trees_at_once)
    sizes = {f"estimate_{i}": len(range(i, num_trees, groups)) for i in range(groups)}
    try:
        # Each partition draws its samples with a seed counted up from the group's, so those of two groups lie far apart.
        fitted = [fare_pipeline(num_trees=n, seed=seed + (i << 32), **params).fit(rows) for i, n in enumerate(sizes.values())]
    finally:
        rows.unpersist()
    forests = [model.stages[-1].setPredictionCol(name) for name, model in zip(sizes, fitted)]
    total = " + ".join(f"{n} * {name}" for name, n in sizes.items())
    mean = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(sizes)}), ({total}) / {num_trees} AS {PREDICTION} FROM __THIS__")
    return PipelineModel([fitted[0].stages[0], *forests, mean])


def with_estimate(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the model's unrounded estimate as ``prediction``; helper columns dropped."""
    return model.transform(df).drop("features")


def rmse_of(scored: DataFrame, label: str = LABEL_COLUMN, prediction: str = PREDICTION) -> DataFrame:
    """One row: rows and the root mean squared error of ``prediction`` against ``label``."""
    err = F.col(label).cast("double") - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Training rows with the model's unrounded estimate and residual."""
    scored = with_estimate(model, rows)
    return scored.select(*TRAINING_COLUMNS, F.col(PREDICTION).alias("estimate"),
                         (F.col(LABEL_COLUMN) - F.col(PREDICTION)).alias("residual"))


def growth_curve(model: PipelineModel, test_rows: DataFrame) -> DataFrame:
    """Test RMSE of the forest made of its first t trees, for t = 1 .. number of trees.

    Every tree scores the test rows in the same pass and the per-tree
    estimates are gathered into one array; running sums over it give each
    prefix forest's mean estimate, and one aggregation computes all errors.
    """
    df = model.stages[0].transform(test_rows.select(LABEL_COLUMN, *FEATURE_COLUMNS))
    trees = [tree for stage in model.stages if isinstance(stage, RandomForestRegressionModel) for tree in stage.trees]
    n = len(trees)
    for i, tree in enumerate(trees):
        df = tree.copy().setFeaturesCol("features").setPredictionCol(f"_t{i}").transform(df)
    per_tree = df.select(F.col(LABEL_COLUMN).cast("double").alias("y"),
                         F.array(*[F.col(f"_t{i}") for i in range(n)]).alias("p"))
    running = per_tree.select(
        "y",
        F.transform("p", lambda _, i: F.aggregate(F.slice("p", 1, i + 1), F.lit(0.0), lambda a, b: a + b)).alias("cs"),
    )
    row = running.agg(
        *[F.sqrt(F.avg(F.pow(F.col("y") - F.col("cs")[t] / F.lit(float(t + 1)), 2))).alias(f"r{t + 1}")
          for t in range(n)]
    )
    return row.select(
        F.stack(F.lit(n), *[x for t in range(1, n + 1) for x in (F.lit(t), F.col(f"r{t}"))]).alias("trees", "rmse")
    )


class ModelMissingError(FileNotFoundError):
    """No fare model is stored where one was expected."""


def load_fare_model(spark, path: str) -> PipelineModel:
    """Load a stored fare model; a missing model is an error, never a default price."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise ModelMissingError(f"no fare model stored at {path}")
    return PipelineModel.load(path)


def priced(prediction: F.Column, reason: F.Column) -> F.Column:
    """The estimate rounded to cents (halves to even), NULL when the request has a reason."""
    return F.when(reason.isNull(), rint_cents(prediction))


# Expected-result SQL (DuckDB dialect) for the training rows, over a view named taxi_trips.
TRAINING_ROWS_SQL = f"""
WITH silver AS ({SILVER_TRIPS_SQL}),
r AS (SELECT trip_distance, pu_location_id, do_location_id, passenger_count,
             CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
             CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS pickup_day_of_week, total_amount
      FROM silver)
SELECT * FROM r
WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND pu_location_id IS NOT NULL
  AND do_location_id IS NOT NULL AND passenger_count IS NOT NULL AND pickup_hour IS NOT NULL
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND total_amount BETWEEN 2.5 AND 200 AND trip_distance > 0.1 AND trip_distance < 200
"""

TRAINING_ROW_COUNT_SQL = f"SELECT count(*) AS rows FROM ({TRAINING_ROWS_SQL})"

"""Training jobs: the served random forest and the tracked linear model.

A model store is a folder holding ``models/<version>/`` (the fitted
preprocessing and regressor as one ``PipelineModel``, its one-row
``metrics`` table and its test ``predictions`` table) and ``model_runs``,
an append-only log of runs. Versions are never overwritten.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.config import FOREST_DEPTH, FOREST_SEED, FOREST_TREES, HISTORY_CUTOFF, SPLIT_SEED, TEST_SHARE
from aerolag.modeling.features import (
    FEATURES,
    FOREST_CATEGORICALS,
    LABEL,
    LINEAR_CATEGORICALS,
    feature_rows,
    fit_preprocessing,
    split_rows,
)
from aerolag.modeling.forest import ForestRegressor
from aerolag.modeling.metrics import regression_metrics
from aerolag.operators.flights import history_rows
from aerolag.session import path_exists
from aerolag.sources.tables import spread_rows

#: Feature vectors that a training task holds at most, about.
TASK_ROWS = 250_000

FOREST_TYPE = "RandomForestRegressor"
LINEAR_TYPE = "LinearRegression"

RUN_LOG_DDL = (
    "run_id string, version int, model_type string, model_path string, params string, "
    "mean_squared_error double, mean_absolute_error double, r2_score double, logged_at timestamp"
)


def next_version(runs: DataFrame) -> DataFrame:
    """One row, ``next_version``: the smallest positive integer no logged
    model version uses (the log is small: one row per trained model)."""
    used = runs.filter(F.col("version").isNotNull()).agg(F.collect_set("version").alias("used"))
    free = F.array_except(F.sequence(F.lit(1), F.size("used") + 1), F.col("used"))
    return used.select(F.array_min(free).cast("int").alias("next_version"))


@dataclass
class TrainedModel:
    model: PipelineModel
    path: str
    version: int | None
    run_id: str
    metrics: DataFrame
    train_rows: int
    test_rows: int


def forest_estimator(
    max_depth: int = FOREST_DEPTH, trees: int = FOREST_TREES, seed: int = FOREST_SEED, split_features: str = "all"
) -> ForestRegressor:
    """The served recipe: 100 bootstrapped trees, seed 42.

    Every split considers all inputs unless ``split_features`` says otherwise.
    For forests that Spark's own fit grows, node ids are cached and checkpointed
    (to the session's checkpoint folder) so deep trees do not rebuild long
    lineages, and a larger aggregation buffer lets each pass over the data grow
    more nodes."""
    return ForestRegressor(
        featuresCol=FEATURES,
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy=split_features,
        maxMemoryInMB=512,
        cacheNodeIds=True,
        checkpointInterval=10,
    )


def linear_estimator() -> LinearRegression:
    """Ordinary least squares with intercept and no penalty. The run log tells
    whether the fit converged."""
    return LinearRegression(
        featuresCol=FEATURES, labelCol=LABEL, regParam=0.0, elasticNetParam=0.0, fitIntercept=True, maxIter=200
    )


def prepared_rows(rows: DataFrame, categoricals: tuple[str, ...], fit_on: str = "all"):
    """Fit preprocessing (on all rows, as the project does, or on the training
    rows only with ``fit_on='train'``), split, and return (prep, features)."""
    split = split_rows(rows, SPLIT_SEED, TEST_SHARE)
    fit_rows = split if fit_on == "all" else split.filter(~F.col("is_test"))
    prep = fit_preprocessing(fit_rows, categoricals)
    return prep, prep.transform(spread_rows(split, TASK_ROWS))


def stored_runs(spark, store: str) -> DataFrame | None:
    """The store's run log, or None before its first run."""
    log = f"{store}/model_runs"
    return spark.read.schema(RUN_LOG_DDL).parquet(log) if path_exists(spark, log) else None


def load_model(spark, store: str, version: int | None = None, run_id: str | None = None) -> PipelineModel:
    """A saved model by its version or by the run that trained it."""
    runs = stored_runs(spark, store)
    wanted = F.col("version") == version if run_id is None else F.col("run_id") == run_id
    found = runs.filter(wanted).select("model_path").first() if runs is not None else None
    if found is None:
        raise LookupError(f"no model of version {version} or run {run_id} in {store}")
    return PipelineModel.load(found["model_path"])


def _log_run(spark, store: str, run: dict) -> None:
    """Append one run to the store's run log."""
    row = spark.createDataFrame([run], RUN_LOG_DDL).withColumn("logged_at", F.current_timestamp())
    row.write.mode("append").parquet(f"{store}/model_runs")


def train_and_save(
    flights: DataFrame,
    runs: DataFrame,
    store: str,
    kind: str = "forest",
    max_depth: int = FOREST_DEPTH,
    fit_on: str = "all",
    cutoff: _dt.datetime = HISTORY_CUTOFF,
) -> TrainedModel:
    """Whole training job.

    ``kind='forest'``: rows that departed before ``cutoff``, four categoricals, saved under the next
    free version number of ``runs`` with metrics rounded to 2 places.
    ``kind='linear'``: all stored rows with the flight number as a fifth
    categorical, logged as a run without a version, metrics unrounded."""
    spark = flights.sparkSession
    if kind == "forest":
        rows = feature_rows(history_rows(flights, cutoff), FOREST_CATEGORICALS)
        categoricals, estimator, digits, model_type = FOREST_CATEGORICALS, forest_estimator(max_depth), 2, FOREST_TYPE
        stored = stored_runs(spark, store)
        known = runs.select("version") if stored is None else runs.select("version").union(stored.select("version"))
        version = next_version(known).first()["next_version"]
        path = f"{store}/models/{version}"
    elif kind == "linear":
        rows = feature_rows(flights, LINEAR_CATEGORICALS)
        categoricals, estimator, digits, model_type = LINEAR_CATEGORICALS, linear_estimator(), None, LINEAR_TYPE
        version = None
        path = f"{store}/runs/{uuid.uuid4().hex}/model"
    else:
        raise ValueError("kind must be 'forest' or 'linear'")
    if path_exists(spark, path):
        raise FileExistsError(f"model {path} already exists")

    prep, data = prepared_rows(rows, categoricals, fit_on)
    data = data.select("doc_id", LABEL, FEATURES, "is_test").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.filter(~F.col("is_test"))
        test = data.filter(F.col("is_test"))
        fitted = estimator.fit(train)
        model = PipelineModel(stages=[*prep.stages, fitted])
        scored = fitted.transform(test).select("doc_id", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
        metrics = regression_metrics(scored, "actual", "predicted", digits).first()
        counts = data.groupBy("is_test").count().collect()
    finally:
        data.unpersist()
    n_test = sum(r["count"] for r in counts if r["is_test"])
    n_train = sum(r["count"] for r in counts if not r["is_test"])

    model.write().save(path)
    metrics_df = spark.createDataFrame(
        [(version, model_type, path, metrics["mean_squared_error"], metrics["mean_absolute_error"], metrics["r2_score"])],
        "version int, model_type string, model_path string, mean_squared_error double, "
        "mean_absolute_error double, r2_score double",
    )
    metrics_df.coalesce(1).write.parquet(f"{path}_metrics")
    # Test actuals and predictions, in seconds, recomputed from the saved model.
    saved = PipelineModel.load(path)
    (
        saved.transform(split_rows(rows).filter("is_test"))
        .select("doc_id", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
        .write.parquet(f"{path}_predictions")
    )
    run_id = uuid.uuid4().hex
    params = {"trees": FOREST_TREES, "seed": FOREST_SEED, "max_depth": max_depth} if kind == "forest" else {"fit_intercept": True}
    params["test_size"] = TEST_SHARE
    if kind == "linear":
        # An iterative fit that used up its iterations has not converged.
        params["iterations"] = fitted.summary.totalIterations
        params["converged"] = params["iterations"] < estimator.getMaxIter()
    _log_run(
        spark,
        store,
        {
            "run_id": run_id,
            "version": version,
            "model_type": model_type,
            "model_path": path,
            "params": json.dumps(params, sort_keys=True),
            "mean_squared_error": metrics["mean_squared_error"],
            "mean_absolute_error": metrics["mean_absolute_error"],
            "r2_score": metrics["r2_score"],
            "logged_at": None,
        },
    )
    result = spark.createDataFrame(
        [(version, run_id, model_type, n_train, n_test, metrics["mean_squared_error"], metrics["mean_absolute_error"], metrics["r2_score"])],
        "version int, run_id string, model_type string, train_rows bigint, test_rows bigint, "
        "mean_squared_error double, mean_absolute_error double, r2_score double",
    )
    return TrainedModel(saved, path, version, run_id, result, n_train, n_test)


def compare_depths(flights: DataFrame, depths: tuple[int, ...], split_features: str = "sqrt") -> DataFrame:
    """Train the forest recipe at each depth on one shared split and feature
    table; one row per depth with unrounded test metrics. By default a split
    looks at a random subset of the inputs, which ranks depths in a fraction of
    the time; ``split_features="all"`` is the served recipe."""
    spark = flights.sparkSession
    rows = feature_rows(history_rows(flights), FOREST_CATEGORICALS)
    prep, data = prepared_rows(rows, FOREST_CATEGORICALS)
    data = data.select("doc_id", LABEL, FEATURES, "is_test").persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        train = data.filter(~F.col("is_test"))
        test = data.filter(F.col("is_test"))
        for depth in depths:
            fitted = forest_estimator(depth, split_features=split_features).fit(train)
            m = regression_metrics(fitted.transform(test), LABEL, "prediction").first()
            out.append((depth, m["test_rows"], m["mean_squared_error"], m["mean_absolute_error"], m["r2_score"]))
    finally:
        data.unpersist()
    return spark.createDataFrame(
        out,
        "max_depth int, test_rows bigint, mean_squared_error double, mean_absolute_error double, r2_score double",
    )

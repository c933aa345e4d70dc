"""Feature pipeline and models on small rows built in the test."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from aerolag.modeling import features as feat
from aerolag.modeling.training import forest_estimator

AIRPORTS = ["AAA", "BBB", "CCC"]
CONDITIONS = ["Clear", "Fog", None]


def _rows(spark, n=300, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        values = {c: float(rnd.randint(0, 30)) for c in feat.NUMERIC_FEATURES}
        values["DepartureMonth"] = 9.0
        dep = AIRPORTS[i % 3]
        label = 100.0 * values["DepartureTempC"] + (500.0 if dep == "BBB" else 0.0) + 7.0
        data.append(
            (f"d{i:04d}", label, *[values[c] for c in feat.NUMERIC_FEATURES], dep, AIRPORTS[(i + 1) % 3], CONDITIONS[i % 3], "Clear")
        )
    ddl = ", ".join(
        ["doc_id string", "ArrivalDelayDuration double"]
        + [f"{c} double" for c in feat.NUMERIC_FEATURES]
        + [f"{c} string" for c in feat.FOREST_CATEGORICALS]
    )
    return spark.createDataFrame(data, ddl)


def test_scaling_constant_unseen_and_null(spark):
    rows = _rows(spark)
    prep = feat.fit_preprocessing(rows)
    lo = rows.agg(F.min("DepartureTempC"), F.max("DepartureTempC")).first()
    probe = rows.limit(1).withColumn("DepartureTempC", F.lit(lo[1] + (lo[1] - lo[0]))).withColumn(
        "DepartureAirport", F.lit("ZZZ")
    )
    out = prep.transform(probe).first()
    assert out["DepartureTempC__scaled"] == pytest.approx(2.0)
    assert out["DepartureMonth__scaled"] == 0.0
    names = feat.feature_names(prep)
    vec = out["features"].toArray()
    dep_slots = [i for i, n in enumerate(names) if n.startswith("DepartureAirport_")]
    assert all(vec[i] == 0.0 for i in dep_slots)
    assert len(names) == len(vec) and vec[18:].sum() == 3.0  # the other three categories are known
    assert "DepartureCondition_None" in names


def test_long_form_one_entry_per_numeric_and_category(spark):
    rows = _rows(spark, n=30)
    prep = feat.fit_preprocessing(rows)
    long = feat.long_form(prep, rows)
    per_row = long.groupBy("doc_id").count().select("count").distinct().collect()
    assert [r[0] for r in per_row] == [len(feat.NUMERIC_FEATURES) + len(feat.FOREST_CATEGORICALS)]
    ones = long.filter(~F.col("feature").isin(*feat.NUMERIC_FEATURES)).select("value").distinct().collect()
    assert [r[0] for r in ones] == [1.0]


def test_split_is_stable_under_repartitioning(spark):
    rows = _rows(spark, n=2000)
    a = {r["doc_id"]: r["is_test"] for r in feat.split_rows(rows).collect()}
    b = {r["doc_id"]: r["is_test"] for r in feat.split_rows(rows.repartition(7)).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.17 < share < 0.23


def test_linear_model_recovers_planted_label(spark):
    rows = _rows(spark)
    prep = feat.fit_preprocessing(rows)
    data = prep.transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="ArrivalDelayDuration", regParam=0.0).fit(data)
    err = model.transform(data).select(F.max(F.abs(F.col("prediction") - F.col("ArrivalDelayDuration")))).first()[0]
    assert err < 1e-3


def test_forest_considers_every_feature():
    from aerolag.modeling.training import forest_estimator

    forest = forest_estimator()
    assert (forest.getFeatureSubsetStrategy(), forest.getNumTrees(), forest.getSeed()) == ("all", 100, 42)


def test_models_share_one_store(spark, small_dir, monkeypatch, tmp_path):
    """A second training takes the next version; both are in one log and load
    by version or run id. Small trees stand in for the served recipe."""
    from aerolag.modeling import training
    from aerolag.sources import flight_history, model_runs

    recipe = training.forest_estimator
    monkeypatch.setattr(training, "forest_estimator", lambda depth: recipe(2, trees=3))
    store = str(tmp_path / "store")
    runs = [training.train_and_save(flight_history(spark, small_dir), model_runs(spark, small_dir), store) for _ in range(2)]
    assert runs[1].version > runs[0].version
    log = training.stored_runs(spark, store)
    assert {r.run_id for r in log.collect()} == {r.run_id for r in runs}
    by_version = training.load_model(spark, store, version=runs[0].version)
    by_run = training.load_model(spark, store, run_id=runs[0].run_id)
    assert by_version.stages[-1].toDebugString == by_run.stages[-1].toDebugString
    with pytest.raises(LookupError):
        training.load_model(spark, store, version=10_000)


def test_route_means_by_hand(spark):
    from aerolag.operators.reports import route_condition_delay

    rows = [("A", "B", "Sunny", 10.0), ("A", "B", "Sunny", 20.0), ("A", "B", None, 60.0), ("A", "B", "Rain", 30.0), ("B", "A", None, 1.0)]
    flights = spark.createDataFrame(rows, "DepartureAirport string, ArrivalAirport string, ArrivalCondition string, ArrivalDelayMinutes double")
    found = {tuple(r) for r in route_condition_delay(flights).collect()}
    assert found == {("A", "B", "Sunny", 2, 15.0, 30.0), ("A", "B", "Rain", 1, 30.0, 30.0)}


def test_training_rows_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    from aerolag.modeling import training

    monkeypatch.setattr(training, "TASK_ROWS", 50)
    _, data = training.prepared_rows(_rows(spark, n=1000).coalesce(1), feat.FOREST_CATEGORICALS)
    held = [r["count"] for r in data.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 1000 and max(held) <= 100

"""Quantiles, drift and running totals against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolag.modeling import features as feat
from aerolag.modeling.requests import request_features, validate_requests
from aerolag.operators.distributions import drift, quantiles
from aerolag.operators.flights import history_rows
from aerolag.operators.totals import running_totals
from aerolag.plans import modeling
from aerolag.schemas import REQUEST_STRING_FIELDS
from aerolag.sources import flight_history, prediction_requests


def test_running_totals_of_a_key_in_many_partitions(spark):
    rows = [("hot", i, i % 7) for i in range(3000)] + [(None, 5, 2), (None, 3, 1), ("cold", None, 4), ("cold", 1, 8)]
    table = spark.createDataFrame(rows, "k string, t int, n int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = running_totals(table, ["k"], [F.col("t").asc_nulls_first()], {"total": F.col("n")}, {"mixed": F.col("t")}).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sums, mixed = np.cumsum([n for _, _, n in rows[:3000]]), np.bitwise_xor.accumulate(np.arange(3000))
    assert all((r.total, r.mixed) == (sums[r.t], mixed[r.t]) for r in found if r.k == "hot")
    assert sorted((str(r.k), str(r.t), r.total) for r in found if r.k != "hot") == [("None", "3", 1), ("None", "5", 3), ("cold", "1", 12), ("cold", "None", 4)]


def test_quantiles_interpolate_between_order_statistics(spark):
    rng = np.random.default_rng(0)
    columns = {"four": [1, 2, 3, 10], "one": [7], "none": [None], "many": rng.integers(0, 50, 999).tolist(), "parts": rng.normal(size=500).tolist()}
    table = spark.createDataFrame([(k, None if v is None else float(v)) for k, vs in columns.items() for v in vs], "name string, value double")
    found = {r.name: r.q for r in quantiles(table, (0.25, 0.5, 0.9)).collect()}
    assert set(found) == set(columns) - {"none"}
    for name, q in found.items():
        assert q == pytest.approx(np.quantile(columns[name], (0.25, 0.5, 0.9)))


def _distance(base, own):
    """Both kinds of drift, over every value that occurs."""
    if not base or not own:
        return None
    values = sorted(set(base) | set(own))
    if isinstance(values[0], str):
        return sum(abs(base.count(v) / len(base) - own.count(v) / len(own)) for v in values) / 2
    a, b = np.sort(base), np.sort(own)
    return np.abs(np.searchsorted(a, values, "right") / len(a) - np.searchsorted(b, values, "right") / len(b)).max()


def test_drift_of_small_samples(spark):
    rng = np.random.default_rng(1)
    base = {"x": rng.integers(0, 9, 200).astype(float).tolist(), "t": list("aaabbc"), "gone": [], "apart": [1.0, 2.0]}
    own = {("w1", "x"): rng.integers(3, 14, 50).astype(float).tolist(), ("w2", "x"): [4.5], ("w1", "t"): list("acdd"), ("w1", "gone"): [1.0], ("w2", "apart"): [9.0, 8.0], ("w3", "x"): []}
    def cell(v):
        return (None, v) if isinstance(v, str) else (v, None)

    left = spark.createDataFrame([(f, *cell(v)) for f, vs in base.items() for v in [*vs, None]], "field string, number double, text string")
    right = spark.createDataFrame([(g, f, *cell(v)) for (g, f), vs in own.items() for v in [*vs, None]], "group string, field string, number double, text string")
    found = {(r.group, r.field): r for r in drift(left, right).collect()}
    assert set(found) == set(own)
    for key, values in own.items():
        r, expected = found[key], _distance(base[key[1]], values)
        assert (r.history_values, r.request_values) == (len(base[key[1]]), len(values))
        assert r.drift is None if expected is None else r.drift == pytest.approx(expected)
    assert found["w1", "t"].unseen == 2 and found["w1", "x"].unseen is None


def test_request_drift_matches_brute_force(spark, small_dir):
    history = feat.model_inputs(history_rows(flight_history(spark, small_dir))).toPandas()
    checked = validate_requests(prediction_requests(spark, small_dir), keep=("received_at",)).filter("valid")
    requests = request_features(checked).withColumn("week", F.expr("cast(date_trunc('week', received_at) AS date)")).toPandas()
    found = modeling.request_drift_report(spark, small_dir).collect()
    assert len(found) == 22 * requests.week.nunique()
    for r in found:
        base, own = history[r.field].dropna().tolist(), requests[requests.week == r.week_start][r.field].dropna().tolist()
        assert (r.history_values, r.request_values) == (len(base), len(own)) and 0 <= r.drift <= 1
        assert r.drift == pytest.approx(_distance(base, own))
        assert r.unseen == (len([v for v in own if v not in set(base)]) if r.field in REQUEST_STRING_FIELDS else None)

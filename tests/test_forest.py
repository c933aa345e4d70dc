"""The forest for mostly-zero inputs on small rows built in the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from aerolag.modeling.forest import ForestModel, ForestRegressor, _Cells


def test_best_split_is_that_of_a_full_search():
    rng = np.random.default_rng(1)
    rows = np.round(rng.normal(size=(60, 6)), 1) * (rng.random((60, 6)) < 0.5)
    label = rng.integers(0, 50, 60) + 40.0 * (rows[:, 3] > 0.2)
    edges = [(v[1:] + v[:-1]) / 2 for v in map(np.unique, rows.T)]
    cells = _Cells(edges)
    owner, index = rows.nonzero()
    cell = cells.of(index, rows[owner, index])
    sums = np.zeros((2, len(cells.where) + 1))
    np.add.at(sums[0], cell[cell >= 0], 1)
    np.add.at(sums[1], cell[cell >= 0], label[owner[cell >= 0]])
    sums[:, -1] = len(label), label.sum()

    def error(side):
        return ((label[side] - label[side].mean()) ** 2).sum()

    left = {(f, i): error(rows[:, f] <= e) + error(rows[:, f] > e) for f, own in enumerate(edges) for i, e in enumerate(own)}
    feature, edge, gain, mean, low, high = cells.best(sums, 1, 0.0)
    below = rows[:, feature] <= edges[feature][edge]
    assert left[feature, edge] == pytest.approx(min(left.values()))
    assert gain == pytest.approx(label.var() * len(label) - min(left.values()))
    assert (mean, low, high) == pytest.approx((label.mean(), label[below].mean(), label[~below].mean()))


def test_finds_the_inputs_that_matter_among_thousands_of_indicators(spark, scratch):
    size = 5000
    entries = [{0: i % 17 / 16, 1 + i % 40: 1.0, 100 + i * 7 % 4900: 1.0} for i in range(2000)]
    labels = [1000.0 * (e[0] > 0.5) + 300.0 * (5 in e) for e in entries]
    rows = spark.createDataFrame([(y, Vectors.sparse(size, e)) for y, e in zip(labels, entries, strict=True)], ["label", "features"])
    model = ForestRegressor(featureSubsetStrategy="all", numTrees=5, maxDepth=3, seed=42).fit(rows)
    assert isinstance(model, ForestModel)
    found = [r.prediction for r in model.transform(rows).collect()]
    assert found == pytest.approx(labels, abs=1e-6)
    importance = model.featureImportances.toArray()
    assert set(importance.argsort()[-2:]) == {0, 5} and importance.sum() == pytest.approx(1)
    PipelineModel(stages=[model]).write().save(f"{scratch}/model")
    again = PipelineModel.load(f"{scratch}/model")
    assert [r.prediction for r in again.transform(rows).collect()] == found
    assert again.stages[0].toDebugString == model.toDebugString


def test_equal_labels_give_a_single_leaf(spark):
    rows = spark.createDataFrame([(7.0, Vectors.dense([float(i), 1.0])) for i in range(20)], ["label", "features"])
    model = ForestRegressor(featureSubsetStrategy="all", numTrees=2, maxDepth=2).fit(rows)
    assert {r.prediction for r in model.transform(rows).collect()} == {7.0}
    assert not model.featureImportances.toArray().any()


def test_a_seed_can_be_negative(spark):
    rows = spark.createDataFrame([(float(i > 9), Vectors.dense([float(i), 1.0])) for i in range(20)], ["label", "features"])
    model = ForestRegressor(featureSubsetStrategy="all", numTrees=2, maxDepth=1, seed=-7).fit(rows)
    assert isinstance(model, ForestModel) and model.transform(rows).count() == 20


def test_all_rows_are_made_together_before_one_is_looked_at(spark, monkeypatch):
    rows = spark.createDataFrame([(float(i > 9), Vectors.dense([float(i), 1.0])) for i in range(20)], ["label", "features"])
    calls = []
    for name in ("count", "first"):
        run = getattr(type(rows), name)
        monkeypatch.setattr(type(rows), name, lambda self, run=run, name=name: calls.append(name) or run(self))
    ForestRegressor(featureSubsetStrategy="all", numTrees=1, maxDepth=1, seed=1).fit(rows)
    assert calls.index("count") < calls.index("first")

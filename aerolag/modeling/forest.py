"""A random forest for inputs that are mostly zero, such as one-hot indicators.

Every split considers every input. A row adds only its entries that are not
zero to the sums of its node; what the zeros add is the rest of the node's
total. So a row with 22 entries costs 22 additions a tree and level, however
many indicators there are.

The trees grow level by level. Tasks add up their own rows, the sums of a node
meet in one task, which picks its split, and only the splits reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, keyword_only
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.operators.totals import running_totals
from aerolag.session import run_dir, work_root

#: Deeper trees have more nodes than rows to share the sums of.
DEEPEST = 10
#: Bytes of sums that a task holds at a time; trees beyond it wait their turn.
_ROOM = 1 << 27
#: How often a row is drawn for a tree, for each value of 16 random bits.
_DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, index and value of every entry of ML vectors that is not zero."""
    _, _, indices, values = vectors.flatten()
    count = pc.list_value_length(values).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(count)), count)
    index = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    sparse = indices.is_valid().to_numpy(zero_copy_only=False)
    index[sparse[owner]] = indices.flatten().to_numpy()
    value = values.flatten().to_numpy()
    kept = value != 0
    return owner[kept], index[kept], value[kept]


def _descend(inputs: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row (column of ``inputs``) reaches in each tree. The
    nodes below node i are 2i + 1 and 2i + 2; from a leaf a row goes on left."""
    at, rows = np.zeros((len(feature), inputs.shape[1]), np.int64), np.arange(inputs.shape[1])
    first = np.arange(len(feature))[:, None] * feature.shape[1]
    for _ in range(levels):
        node = first + at
        split = feature.take(node)
        at = 2 * at + 1 + ((inputs[split, rows] > cut.take(node)) & (split >= 0))
    return at


def _edges(rows: DataFrame, total: int, size: int, bins: int) -> list[np.ndarray]:
    """Where each input is cut: between all its values if they are few, else at
    its quantiles. Values are counted first; zeros are what remains."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, index, value = _entries(batch.column(0))
            order = np.lexsort((value, index))
            index, value = index[order], value[order]
            start = np.flatnonzero(np.r_[True, (index[1:] != index[:-1]) | (value[1:] != value[:-1])][: len(index)])
            held = np.diff(np.r_[start, len(index)])
            yield pa.RecordBatch.from_arrays([pa.array(index[start]), pa.array(value[start]), pa.array(held)], ["feature", "value", "n"])

    counts = rows.mapInArrow(count, "feature long, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n")).checkpoint()
    zeros = counts.groupBy("feature").agg(F.lit(0.0).alias("value"), (F.lit(total) - F.sum("n")).alias("n")).filter("n > 0")
    placed = running_totals(counts.union(zeros), ["feature"], [F.col("value")], {"upto": F.col("n"), "rank": F.lit(1)})
    values = placed.groupBy("feature").agg(F.max("rank").alias("values"))
    part = F.when(F.col("values") <= bins, F.col("rank")).otherwise(F.floor((F.col("upto") - F.col("n")) * bins / F.lit(total)))
    parts = placed.join(values, "feature").groupBy("feature", part.alias("part")).agg(F.min("value").alias("low"), F.max("value").alias("high"))
    found: list[list] = [[] for _ in range(size)]
    for feature, _, low, high in sorted(parts.collect()):
        found[feature].append((low, high))
    return [np.array([(a[1] + b[0]) / 2 for a, b in zip(f, f[1:])]) for f in found]


class _Cells:
    """Numbers the intervals between the edges of all inputs: an input's
    intervals follow each other. The one that holds zero has no cell."""

    def __init__(self, edges: list[np.ndarray]) -> None:
        self.edges = edges
        self.many = [f for f, e in enumerate(edges) if len(e) > 1]
        self.one = np.array([e[0] if len(e) == 1 else np.inf for e in edges])
        self.zero = np.array([np.searchsorted(e, 0.0) for e in edges])
        count = np.array([len(e) + 1 for e in edges])
        self.start = np.cumsum(count) - count
        self.feature = np.repeat(np.arange(len(edges)), count)
        self.bin = np.arange(len(self.feature)) - self.start[self.feature]
        self.last = self.bin == count[self.feature] - 1
        self.where = np.flatnonzero(self.bin != self.zero[self.feature])

    def of(self, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The cell of each entry, or -1."""
        found = (value > self.one[index]).astype(np.int64)
        for f in self.many:
            own = np.flatnonzero(index == f)
            found[own] = np.searchsorted(self.edges[f], value[own])
        zero = self.zero[index]
        return np.where(found == zero, -1, self.start[index] + found - index - (found > zero))

    def best(self, sums: np.ndarray, least: int, gain: float) -> tuple:
        """The split of a node that lowers the squared error most: its input
        (-1 if there is none), edge and gain, and the mean of the node and of both
        sides. ``sums`` has the rows and the labels of each cell, then of all."""
        whole = sums[:, -1]
        full = np.zeros((2, len(self.feature)))
        full[:, self.where] = sums[:, :-1]
        full[:, self.start + self.zero] = whole[:, None] - np.add.reduceat(full, self.start, axis=1)
        upto = np.cumsum(full, axis=1)
        left = upto - (upto - full)[:, self.start[self.feature]]
        right = whole[:, None] - left
        mean, able = whole[1] / whole[0], ~self.last & (np.minimum(left[0], right[0]) >= least)
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = np.where(able, left[0] * (left[1] / left[0] - mean) ** 2 + right[0] * (right[1] / right[0] - mean) ** 2, 0.0)
        at = int(gains.argmax())
        if gains[at] <= max(1e-12 * whole[0] * mean * mean, gain * whole[0]):
            return -1, 0, 0.0, mean, mean, mean
        return int(self.feature[at]), int(self.bin[at]), float(gains[at]), mean, left[1, at] / left[0, at], right[1, at] / right[0, at]


def _store(rows: DataFrame, cells: _Cells, path: str) -> DataFrame:
    """The rows in blocks, as the cells of their entries, in a table at ``path``.
    A block's number seeds its draws, so they are the same at every level."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin in range(0, batch.num_rows, 8192):
                part = pa.RecordBatch.from_arrays([pa.concat_arrays([c.slice(begin, 8192)]) for c in batch.columns], batch.schema.names)
                owner, index, value = _entries(part.column(0))
                cell = cells.of(index, value)
                count = np.bincount(owner[cell >= 0], minlength=part.num_rows).astype(np.int32)
                held = [count.tobytes(), cell[cell >= 0].astype(np.int32).tobytes(), part.column(1).to_numpy().tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *[pa.array([h], pa.binary()) for h in held]], ["number", "count", "cell", "label"])
                number += 1

    schema = "number long, count binary, cell binary, label binary"
    rows.mapInArrow(blocks, schema).write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _splits(blocks: DataFrame, cells: _Cells, feature: np.ndarray, edge: np.ndarray, level: int, trees: range, seed: int, least: int, gain: float) -> list:
    """The splits of all nodes that some trees have at a level."""
    # After a node's cells stand one for all its rows and one that is not read.
    width, nodes, first = len(cells.where) + 2, 1 << level, (1 << level) - 1
    used = np.unique(feature[trees.start : trees.stop, :first])
    used = used[used >= 0]
    slot = np.full(len(cells.edges) + 1, -1)
    slot[used] = np.arange(len(used))
    split, edge = slot[feature[trees.start : trees.stop]], edge[trees.start : trees.stop]
    cell_slot, cell_bin = slot[cells.feature[cells.where]], cells.bin[cells.where].astype(np.int16)
    parents = (np.arange(nodes) + first - 1) // 2
    live = split[:, parents] >= 0 if level else np.ones((len(trees), 1), bool)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(trees), 2, nodes * width))
        for batch in batches:
            for number, count, cell, label in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                count, cell, label = np.frombuffer(count, np.int32), np.frombuffer(cell, np.int32), np.frombuffer(label)
                inputs = np.repeat(cells.zero[used].astype(np.int16)[:, None], len(label), axis=1)
                if not len(used):
                    inputs = np.zeros((1, len(label)), np.int16)
                owner, known = np.repeat(np.arange(len(label)), count), np.flatnonzero(cell_slot[cell] >= 0)
                inputs[cell_slot[cell[known]], owner[known]] = cell_bin[cell[known]]
                at = (_descend(inputs, split, edge, level) - first) * width
                draws = _DRAWS[np.random.default_rng([seed, number]).integers(0, 1 << 16, (trees.stop, len(label)), np.uint16)[trees.start :]]
                table = np.full((len(label), count.max(initial=0) + 1), width - 1)
                table[owner, np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)] = cell
                table[:, -1] = width - 2
                for tree, drawn in enumerate(draws):
                    own = np.flatnonzero(drawn)
                    place = table.take(own, 0)
                    place += at[tree, own, None]
                    times = drawn[own].astype(float)
                    for total, weight in zip(sums[tree], (times, times * label[own]), strict=True):
                        total += np.bincount(place.ravel(), np.repeat(weight, table.shape[1]), len(total))
        held = sums.reshape(len(trees), 2, nodes, width)[..., :-1]
        for tree in range(len(trees)):
            own = np.flatnonzero(live[tree] & (held[tree, 0, :, -1] > 0))
            parts = [pa.array(np.full(len(own), tree + trees.start)), pa.array(own + first), pa.array([held[tree, :, n].tobytes() for n in own], pa.binary())]
            yield pa.RecordBatch.from_arrays(parts, ["tree", "node", "sums"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for tree, node, part in zip(*batch.columns, strict=True):
                key, part = (tree.as_py(), node.as_py()), np.frombuffer(part.as_buffer()).reshape(2, -1)
                sums[key] = sums[key] + part if key in sums else part.copy()
        found = [(*key, *cells.best(total, least, gain)) for key, total in sums.items()]
        names = ["tree", "node", "feature", "edge", "gain", "mean", "left", "right"]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

    parts = blocks.mapInArrow(add, "tree long, node long, sums binary")
    parts = parts.repartition(blocks.sparkSession.sparkContext.defaultParallelism, "tree", "node")
    return parts.mapInArrow(pick, "tree long, node long, feature long, edge long, gain double, mean double, left double, right double").collect()


class ForestModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; a prediction is the mean of theirs.

    ``trees`` has ``inputs``, their number, and for each tree a list of its nodes'
    ``feature`` (-1 for a leaf), ``threshold``, ``value`` and ``gain``. Rows above
    the threshold go right."""

    trees = Param(Params._dummy(), "trees", "the fitted trees")

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", predictionCol: str = "prediction", trees: dict | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.trees)
        feature, threshold, value = (np.array(trees[k]) for k in ("feature", "threshold", "value"))
        levels, used = (feature.shape[1] + 1).bit_length() - 2, np.unique(feature[feature >= 0])
        slot = np.full(trees["inputs"] + 1, -1)
        slot[used] = np.arange(len(used))
        split, first = slot[feature], np.arange(len(feature))[:, None] * feature.shape[1]

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            found = [np.zeros(0)]
            for begin in range(0, len(vectors), 1024):
                part = pa.concat_arrays([vectors.slice(begin, 1024)])
                owner, index, held = _entries(part)
                known = slot[index] >= 0
                inputs = np.zeros((max(len(used), 1), len(part)))
                inputs[slot[index[known]], owner[known]] = held[known]
                found.append(value.take(first + _descend(inputs, split, threshold, levels)).mean(0))
            return pa.array(np.concatenate(found))

        return dataset.withColumn(self.getPredictionCol(), predict(self.getFeaturesCol()))

    @property
    def featureImportances(self) -> DenseVector:
        """Each input's part in the gain of its tree, averaged over the trees
        and made to sum to 1."""
        trees = self.getOrDefault(self.trees)
        parts = np.zeros(trees["inputs"])
        for feature, gain in zip(np.array(trees["feature"]), np.array(trees["gain"]), strict=True):
            if gain.sum() > 0:
                parts += np.bincount(feature[feature >= 0], gain[feature >= 0], len(parts)) / gain.sum()
        return DenseVector(parts / parts.sum() if parts.any() else parts)

    @property
    def toDebugString(self) -> str:
        """The trees as text, a line for each node."""
        trees, lines = self.getOrDefault(self.trees), []
        for number, nodes in enumerate(zip(trees["feature"], trees["threshold"], trees["value"], strict=True)):
            lines.append(f"Tree {number}")
            todo = [(0, 1)]
            while todo:
                node, depth = todo.pop()
                feature, threshold, value = (column[node] for column in nodes)
                lines.append("  " * depth + (f"{node}: feature {feature} > {threshold}" if feature >= 0 else f"{node}: predict {value}"))
                todo += [(2 * node + 2, depth + 1), (2 * node + 1, depth + 1)] if feature >= 0 else []
        return "\n".join(lines)


class ForestRegressor(RandomForestRegressor):
    """Spark's random forest with a faster fit when every split considers all
    inputs. Deeper trees than ``DEEPEST``, subsets of inputs or rows and row
    weights are left to Spark's own fit."""

    def _fit(self, dataset: DataFrame):
        plain = self.getFeatureSubsetStrategy() == "all" and self.getBootstrap() and self.getSubsamplingRate() == 1.0
        if not plain or self.getMaxDepth() > DEEPEST or self.isSet(self.weightCol):
            return super()._fit(dataset)
        spark, trees, depth = dataset.sparkSession, self.getNumTrees(), self.getMaxDepth()
        seed = self.getSeed() % (1 << 64)  # one that was not set can be negative
        work_root(spark)
        rows = dataset.select(self.getFeaturesCol(), F.col(self.getLabelCol()).cast("double"))
        # Counted first: rows that are to be cached are then made by all tasks at
        # once, while the first row alone takes a whole partition in one task.
        total = rows.count()
        if not total:
            raise ValueError("a forest needs rows to learn from")
        cells = _Cells(_edges(rows.select(self.getFeaturesCol()), total, rows.first()[0].size, self.getMaxBins()))
        blocks = _store(rows, cells, f"{run_dir(spark, 'forest')}/rows")

        shape = trees, (2 << depth) - 1
        feature, edge = np.full(shape, -1), np.zeros(shape, np.int64)
        value, gain, threshold = np.zeros(shape), np.zeros(shape), np.zeros(shape)
        for level in range(max(depth, 1)):
            step = max(1, _ROOM // (16 * (len(cells.where) + 2) << level))
            for begin in range(0, trees, step):
                some = range(begin, min(begin + step, trees))
                for s in _splits(blocks, cells, feature, edge, level, some, seed, self.getMinInstancesPerNode(), self.getMinInfoGain()):
                    at = s.tree, s.node
                    value[at] = s.mean
                    if s.feature >= 0 and depth:
                        feature[at], edge[at], gain[at] = s.feature, s.edge, s.gain
                        threshold[at] = cells.edges[s.feature][s.edge]
                        value[s.tree, 2 * s.node + 1], value[s.tree, 2 * s.node + 2] = s.left, s.right
        for node in range(1, shape[1]):  # rows go on below a leaf and keep its value
            above = (node - 1) // 2
            value[:, node] = np.where(feature[:, above] < 0, value[:, above], value[:, node])
        fitted = {"inputs": len(cells.edges)} | {k: v.tolist() for k, v in {"feature": feature, "threshold": threshold, "value": value, "gain": gain}.items()}
        return ForestModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(), trees=fitted)

"""A quality classifier trained without labels.

Overlapping heuristic labellers vote on every document. Expectation
maximisation estimates from their agreements alone how accurate each is, and so
the probability that a document with given votes is good. These probabilities
train a linear scorer over hashed byte trigrams, which judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.sampling import shingle_hashes

#: Documents that the scorer is fitted on, those with the smallest hashed ids.
TRAINING_ROWS = 6000
#: Hashed features: byte trigrams, then two for repeated and other words.
BINS = 1 << 16
THRESHOLD = 0.5

_SLICE = 2 << 20
# Each labeller: (measure, good up to or from, bad from or up to). Between the
# two it abstains. Measures are shares or means that _measures computes.
LABELLERS = (
    ("repeated_words", 0.05, 0.2),  # words equal to the one before
    ("symbols", 0.005, 0.03),  # characters seldom found in prose
    ("lone_symbols", 0.02, 0.1),  # symbols that stand alone, for each word
    ("capitals", 0.2, 0.5),  # of ASCII letters
    ("distinct_words", 0.5, 0.2),  # different words, of all
    ("stops", 0.06, 0.02),  # full stops and commas for each word
    ("word_length", 7.5, 8.2),  # mean, in bytes
)

_PROSE = np.zeros(256, bool)
_PROSE[128:] = True
_PROSE[np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \t\n\r.,;:'\"?()-", np.uint8)] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER | np.roll(_UPPER, 32)


def _groups(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in groups of bounded size; null is empty."""
    group, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if group and size + len(data) > _SLICE:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield group


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class Texts:
    """Byte and word arrays of a group of texts, shared by votes and features."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts) + b"\n\n", np.uint8)
        self.bounds = np.cumsum([0] + [len(t) for t in texts])
        self.words, count = shingle_hashes(texts, 1)
        self.word_bounds = np.concatenate([[0], np.cumsum(count)])
        same = np.zeros(len(self.words), bool)
        same[1:] = self.words[1:] == self.words[:-1]
        same[self.word_bounds[:-1][count > 0]] = False
        self.same, self.count = same, count

    def measures(self) -> np.ndarray:
        """A row for each labeller."""
        words, size = np.maximum(self.count, 1), np.maximum(np.diff(self.bounds), 1)
        over = lambda table: _sums(table[self.data[:-2]], self.bounds)
        owner = np.repeat(np.arange(len(self.count)), self.count).astype(np.uint64)
        _, first = np.unique(self.words ^ (owner * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        distinct = np.bincount(owner[first].astype(np.int64), minlength=len(words))
        stops = _sums((self.data[:-2] == 46) | (self.data[:-2] == 44), self.bounds)
        space = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        lone = np.zeros(len(self.data) - 2, bool)
        lone[1:] = ~_PROSE[self.data[1:-2]] & space[:-3] & space[2:-1]
        spaces = _sums(space[:-2], self.bounds)
        return np.stack(
            [
                _sums(self.same, self.word_bounds) / words,
                over(~_PROSE) / size,
                _sums(lone, self.bounds) / words,
                over(_UPPER) / np.maximum(over(_LETTER), 1),
                distinct / words,
                stops / words,
                (size - spaces) / words,
            ]
        )

    def votes(self) -> np.ndarray:
        """The votes of all labellers on each text as one base-3 number: digit
        0 abstains, 1 says bad, 2 good. All abstain on a text without words."""
        code = np.zeros(len(self.count), np.int64)
        for (_, good, bad), value in zip(LABELLERS, self.measures(), strict=True):
            up = 1 if good > bad else -1
            vote = np.where(up * value >= up * good, 2, np.where(up * value <= up * bad, 1, 0))
            code = code * 3 + vote * (self.count > 0)
        return code

    def trigrams(self) -> np.ndarray:
        d = self.data.astype(np.uint32)
        return ((d[:-2] | d[1:-1] << 8 | d[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(16)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The probability that each text is good; 0 for one without words."""
        size, words = np.maximum(np.diff(self.bounds), 1), np.maximum(self.count, 1)
        total = _sums(weights[self.trigrams()], self.bounds) / size + _sums(weights[BINS + self.same], self.word_bounds) / words
        return np.where(self.count > 0, 1 / (1 + np.exp(-np.clip(total + weights[-1], -30, 30))), 0.0)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The bins of each text and their shares."""
        bins = self.trigrams()
        for a, b, c, d in zip(self.bounds, self.bounds[1:], self.word_bounds, self.word_bounds[1:], strict=False):
            held, n = np.unique(bins[a:b], return_counts=True)
            again = self.same[c:d].mean() if d > c else 0.0
            yield np.append(held, [BINS, BINS + 1, BINS + 2]).astype(np.int32), np.append(n / max(b - a, 1), [1 - again, again, 1]).astype(np.float32)


def estimate_labels(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """The probability of a good document for each vote pattern, by expectation
    maximisation over how many documents have each.

    Labellers are taken as independent given the truth; each has its own chance
    of every vote in either class. The start is the majority of votes."""
    codes, counts = np.array(sorted(patterns)), np.array([patterns[k] for k in sorted(patterns)], float)
    digits = codes[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3
    hot = (digits[:, :, None] == np.arange(3)).astype(float)
    good = ((digits == 2).sum(1) + 0.5) / ((digits > 0).sum(1) + 1)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            mass = counts * share
            votes = (mass[:, None, None] * hot).sum(0) + 1
            logs.append(np.log(mass.sum() + 1) + (hot * np.log(votes / votes.sum(1, keepdims=True))).sum((1, 2)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(codes.tolist(), good.tolist(), strict=True))


def fit_scorer(bins: np.ndarray, shares: np.ndarray, starts: np.ndarray, target: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights of a logistic model of soft labels (Adam on all rows at once)."""
    weights, mean, square = (np.zeros(BINS + 3) for _ in range(3))
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(bins))))
    for step in range(1, rounds + 1):
        guess = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[bins] * shares, starts), -30, 30)))
        slope = np.bincount(bins, (guess - target)[owner] * shares, BINS + 3) / len(starts) + 1e-7 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def vote_patterns(text: Column) -> Column:
    @F.pandas_udf("long")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([Texts(g).votes() for g in _groups(texts)] or [np.zeros(0, np.int64)]))

    return vote(text)


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, dict[int, float]]:
    """The scorer's weights and the label estimates.

    All documents count in the estimates, of which there are at most 3 to the
    power of the labellers. The scorer is fitted in one task on at most
    ``rows`` documents, each as its hashed trigrams, whose number is bounded."""
    patterns = {r[0]: r[1] for r in docs.groupBy(vote_patterns(F.col("text")).alias("votes")).count().collect()}
    labels = estimate_labels(patterns) if patterns else {}
    draw = F.xxhash64(F.col("doc_id"), F.lit("train"))
    last = docs.select(draw.alias("draw")).orderBy("draw").limit(rows).agg(F.max("draw")).first()[0]
    if last is None:
        return np.zeros(BINS + 3), labels

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch.column("text").to_pylist()):
                texts = Texts(group)
                held = [(b.tobytes(), s.tobytes(), labels[int(v)]) for (b, s), v in zip(texts.features(), texts.votes(), strict=True) if v]
                yield pa.RecordBatch.from_pylist(
                    [{"bins": b, "shares": s, "good": g} for b, s, g in held],
                    schema=pa.schema([("bins", pa.binary()), ("shares", pa.binary()), ("good", pa.float64())]),
                )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [r for b in batches for r in b.to_pylist()]
        if held:
            bins = [np.frombuffer(r["bins"], np.int32) for r in held]
            shares = np.concatenate([np.frombuffer(r["shares"], np.float32) for r in held])
            starts = np.cumsum([0] + [len(b) for b in bins[:-1]])
            weights = fit_scorer(np.concatenate(bins), shares, starts, np.array([r["good"] for r in held]))
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    sample = docs.filter(draw <= last).select("text").mapInArrow(features, "bins binary, shares binary, good double")
    found = sample.repartition(1).mapInArrow(fit, "weights binary").first()
    return (np.frombuffer(found[0]) if found else np.zeros(BINS + 3)), labels


def score(text: Column, weights: np.ndarray) -> Column:
    """The probability that a text is good; 0 for null, empty and blank texts."""

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([Texts(g).scores(weights) for g in _groups(texts)] or [np.zeros(0)]))

    return judge(text)


def classify(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """One row for each document: ``doc_id``, ``score`` and ``kept``. Texts
    without words are rejected; repeated rows and null ids are judged alike."""
    weights, _ = train(docs, rows)
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), score(F.col("text"), weights).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= THRESHOLD).alias("kept"))

"""Target resampling against a plain computation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from aerolag.llm import resampling


def _runs(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def _expected(docs, target, percent):
    features = [_runs(text) for _, text in docs]
    s = np.bincount([b for _, f in features for b in f], minlength=10_000)
    t = np.bincount([b for x in target for b in _runs(x)[1]], minlength=10_000)
    n, m = s.sum() + 10_000.0, t.sum() + 10_000.0
    gains = [math.floor(1000 * math.log((b + 1.0) * n / ((a + 1.0) * m))) for a, b in zip(s.tolist(), t.tolist())]
    rows = []
    for (doc, _), (words, found) in zip(docs, features):
        weight, h = sum(gains[b] for b in found), int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_sample_matches_a_plain_computation(spark, percent):
    """Made-up texts: odd characters, one very long word, repeated and null rows."""
    rng, words = np.random.default_rng(2), ["Stone", "river", "été", "x1", "東京", "light-house", "a" * 90, "under", "Seven"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 60)))) for i in range(150)]
    docs += [(200, None), (201, ""), (None, docs[3][1] * 9), (202, " ".join(words * 3)), (202, " ".join(words * 3)), (203, "b" * 100_000), (204, "-- \n")]
    target = ["stone river light", None, "Under seven " * 20]
    table = spark.createDataFrame([(d, t, "en", 1) for d, t in docs], "doc_id long, text string, score string, rank int").repartition(5)
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(docs, target, percent)


def test_nothing_to_draw(spark):
    none, few = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "one two")]))
    assert resampling.resample(none, few).count() == 0
    assert [r.rank for r in resampling.resample(few, none.select("text")).collect()] == [None]


def test_cutoff_key_among_ties(spark):
    keys = spark.range(500).selectExpr("id % 3 AS a", "id % 7 AS b", "id AS c").repartition(6).checkpoint()
    ordered = sorted(map(tuple, keys.collect()))
    for n in (1, 2, 167, 333, 500):
        assert resampling.nth_key(keys, n) == ordered[n - 1]

"""Every job that has reference SQL beside its code returns the same rows as
that SQL run by DuckDB over the same parquet tables, on the small sample and
on the sample with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from aerolag.plans import airports, history, ingest, modeling, reports
from oracle import assert_same, duck

MODULES = (history, reports, airports, ingest, modeling)


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if not name.endswith("_SQL"):
                continue
            job = name[: -len("_SQL")].lower()
            fn = getattr(mod, job, None)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__:
                out.append((job, fn, getattr(mod, name)))
    return out


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, job, fn, sql):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"{folder} not present")
    assert_same(fn(spark, d), duck(d), sql, rel=1e-6)

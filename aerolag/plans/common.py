"""Helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from aerolag.session import work_root


def dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, used to keep derived tables of
    different inputs apart under the work root. A path with a scheme is taken as
    it is; any other is made absolute first."""
    place = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def derived_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fixed location of a table derived from ``data_dir`` (rewritten in place
    by idempotent jobs)."""
    return f"{work_root(spark)}/aerolag/derived/{dataset_key(data_dir)}/{name}"

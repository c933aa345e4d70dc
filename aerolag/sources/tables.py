"""Readers of the project's parquet tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
files) and is read with its declared schema, so a drifting file fails loudly
instead of silently changing types. Column pruning and filter pushdown are left
to the optimizer: callers select and filter, and the scan reads only what they
use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolag.schemas import TABLE_DDL


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the project's tables, with its declared schema."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy narrow work (JSON parsing, model fitting and scoring)
    at least one partition per core.

    A large input already arrives in many file splits and is returned as is;
    only an input with fewer partitions than the session's default
    parallelism (a small table in one or two files) is redistributed, so the
    extra shuffle only ever touches small data."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def spread_rows(df: DataFrame, most: int) -> DataFrame:
    """Like :func:`spread`, with about ``most`` rows in a partition at most,
    for rows that become much larger than they are in their files."""
    target = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // most))
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_history")


def flight_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_payloads")


def weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_payloads")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_requests")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_outcomes")

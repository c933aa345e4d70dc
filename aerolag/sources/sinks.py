"""Writers: append-only flight tables, atomic table publication, and
idempotent per-batch writes for streaming sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from aerolag.session import path_exists, rename_path


def append_partitioned(df: DataFrame, path: str, partition_col: str = "dep_date") -> bool:
    """Append rows to a table partitioned by ``partition_col``.

    Existing date partitions are never rewritten: new files are added beside
    the old ones (a late flight landing in an earlier day must not wipe that
    day). Rows are clustered by date first, so a load adds few files to each. An empty batch writes nothing and returns False."""
    if df.isEmpty():
        return False
    df.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
    return True


def publish_table(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ()) -> str:
    """Write a whole table atomically: the rows go to a hidden sibling folder
    first and are moved to ``path`` with one rename, so readers see either no
    table or the complete one. Fails if ``path`` already exists."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(staging)
    rename_path(spark, staging, path)
    return path


def overwrite_batch(df: DataFrame, path: str, batch_col: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one micro-batch so that a replay of the same batch replaces its own
    files instead of adding copies: dynamic partition overwrite on
    ``partition_cols + (batch_col,)`` touches only this batch's partitions."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, batch_col)
        .parquet(path)
    )

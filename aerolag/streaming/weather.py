"""Streaming upkeep of the hourly weather table.

Landed weather responses are read as a stream; each micro-batch upserts its
airport-days into a table partitioned by ``request_date``: for the dates the
batch touches, the stored rows and the batch rows are merged, the latest
counting fetch of each airport-day is kept (a later refetch replaces all
readings of its day, even ones it lacks), and only those date partitions are
rewritten. Error and invalid responses never count, so they never replace.
Replaying a batch gives the same partitions, so a restart neither loses nor
doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.operators import payloads as pops
from aerolag.schemas import WEATHER_PAYLOADS_DDL
from aerolag.session import path_exists

READING_TABLE_DDL = (
    "airport string, time timestamp_ntz, temp_c double, humidity int, precip_mm double, wind_kph double, "
    "condition_text string, condition_code int, vis_km double, gust_kph double, "
    "payload_id bigint, hour_index int, fetched_at timestamp, request_date date"
)
READING_TABLE_COLUMNS = tuple(field.split()[0] for field in READING_TABLE_DDL.split(", "))


def upsert_readings(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merge one batch of landed weather payloads into the hourly table. A batch
    of failed responses alone leaves a table without rows."""
    new = pops.exploded_weather_readings(batch.dropDuplicates(["payload_id"])).select(*READING_TABLE_COLUMNS)
    if path_exists(spark, table_path):
        dates = new.select("request_date").distinct()
        old = spark.read.schema(READING_TABLE_DDL).parquet(table_path).join(dates, "request_date", "left_semi").select(*READING_TABLE_COLUMNS)
        merged_input = old.unionByName(new)
    else:
        merged_input = new
    # Keep the winning fetch of each airport-day, its marker row included, so
    # that an empty refetch still supersedes older readings next time.
    latest = (
        merged_input.groupBy(F.col("airport").alias("_airport"), F.col("request_date").alias("_day"))
        .agg(F.max(F.struct("fetched_at", "payload_id")).alias("_fetch"))
    )
    same_day = F.col("airport").eqNullSafe(F.col("_airport")) & F.col("request_date").eqNullSafe(F.col("_day"))
    merged = merged_input.join(
        latest, same_day & (F.struct("fetched_at", "payload_id") == F.col("_fetch")), "left_semi"
    ).dropDuplicates(["payload_id", "hour_index"])
    # The merged rows replace the files they were read from: cut the lineage
    # first (a reliable checkpoint in the shared checkpoint folder).
    merged = merged.checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("request_date")
        .parquet(table_path)
    )


def run_weather_upkeep(
    spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every landed weather file not yet processed, then stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_readings(spark, batch, table_path)

    stream = (
        spark.readStream.schema(WEATHER_PAYLOADS_DDL)
        .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
        .parquet(landing_path)
    )
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_weather_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The hourly weather table in the columns of the batch flattening."""
    return (
        spark.read.schema(READING_TABLE_DDL).parquet(table_path)
        .filter(F.col("hour_index").isNotNull())
        .select(*pops.WEATHER_READING_COLUMNS)
    )

"""Continuously updated reports over stored flights arriving as a stream.

Both use stateful streaming aggregation with no watermark: the reports must
not drop late rows however late they come, so state holds one small row per
group (per condition; per airport and UTC hour). The state store lives in the
checkpoint folder, so a restart resumes from saved state without double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.times import parse_utc
from aerolag.operators.flights import history_rows
from aerolag.schemas import FLIGHT_HISTORY_DDL
from aerolag.sources.sinks import overwrite_batch

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large aggregation state off the JVM heap (RocksDB state store),
    unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, _ROCKSDB)


def _flight_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None) -> DataFrame:
    return (
        spark.readStream.schema(FLIGHT_HISTORY_DDL)
        .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
        .parquet(landing_path)
    )


def run_delay_by_condition(
    spark: SparkSession, landing_path: str, result_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> None:
    """Running count and delay sum per exact arrival condition text of history
    flights. Each trigger rewrites the (small) complete result table."""
    _use_rocksdb_state(spark)
    flights = history_rows(_flight_stream(spark, landing_path, max_files_per_trigger))
    grouped = (
        flights.filter(F.col("ArrivalWeather.condition_text").isNotNull())
        .groupBy(F.col("ArrivalWeather.condition_text").alias("condition"))
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("ArrivalDelayDuration").alias("delay_seconds"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (
        grouped.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_delay_by_condition(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select(
        "condition", "flights", (F.col("delay_seconds") / F.col("flights") / 60.0).alias("avg_delay_minutes")
    )


def run_departures_per_hour(
    spark: SparkSession, landing_path: str, result_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> None:
    """Departures per airport in hourly UTC windows. Each trigger emits only
    the groups it changed (update mode) into its own batch partition; the
    reader keeps the newest count per group."""
    _use_rocksdb_state(spark)
    flights = _flight_stream(spark, landing_path, max_files_per_trigger)
    t = parse_utc("DepartureTimeUTC")
    counts = (
        flights.withColumn("_t", t)
        .filter(F.col("_t").isNotNull())
        .groupBy("DepartureAirport", F.window("_t", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("departures"))
        .select("DepartureAirport", F.col("w.start").alias("window_start"), "departures")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch.withColumn("batch_id", F.lit(batch_id)), result_path, "batch_id")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_departures_per_hour(spark: SparkSession, result_path: str) -> DataFrame:
    """Newest emitted count per (airport, window): a max over the batch id,
    partially aggregated."""
    return (
        spark.read.parquet(result_path)
        .groupBy("DepartureAirport", "window_start")
        .agg(F.max(F.struct("batch_id", "departures")).alias("_n"))
        .select("DepartureAirport", "window_start", F.col("_n.departures").alias("departures"))
    )

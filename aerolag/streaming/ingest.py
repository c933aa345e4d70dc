"""The load job as a stream: landed flight-status files are flattened,
enriched with the nearest weather and appended as they arrive.

Progress is durable in the checkpoint folder, and every micro-batch writes
its rows into its own ``batch_id`` partitions (under the ``dep_date``
partitions) with dynamic partition overwrite, so a batch replayed after a
crash replaces its own files instead of adding copies. Refetched pages are
resolved when the table is read: the latest fetch of each page wins, the same
rule as the batch load, so the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.times import local_date
from aerolag.operators import payloads as pops
from aerolag.operators.weather import enrich_with_days, readings_by_day
from aerolag.schemas import FLIGHT_PAYLOADS_DDL
from aerolag.session import path_exists
from aerolag.sources.sinks import overwrite_batch

PAGE_COLUMNS = ("airport", "request_date", "page", "fetched_at")

ENRICHED_COLUMNS = (
    "payload_id",
    "item_index",
    "FlightNumber",
    "DepartureAirport",
    "DepartureTimeLocal",
    "DepartureTimeUTC",
    "DepartureDelayDuration",
    "ArrivalAirport",
    "ArrivalTimeLocal",
    "ArrivalTimeUTC",
    "ArrivalDelayDuration",
    "AircraftCode",
    "source",
    "DepartureWeather",
    "ArrivalWeather",
)


def enrich_batch(payloads: DataFrame, days: DataFrame) -> DataFrame:
    """One micro-batch of landed payloads to enriched rows, keeping the page
    key and fetch time of every counting payload (a payload without flights
    keeps one marker row, so it can still supersede an older fetch)."""
    items = pops.exploded_flight_items(payloads.dropDuplicates(["payload_id"]))
    records = pops.flight_records(items, keep=PAGE_COLUMNS)
    enriched = enrich_with_days(records, days)
    return enriched.select(*PAGE_COLUMNS, *ENRICHED_COLUMNS).withColumn(
        "dep_date", local_date("DepartureTimeLocal")
    )


def quarantine_batch(payloads: DataFrame) -> DataFrame:
    """Rejected payloads and bad items of one micro-batch."""
    distinct = payloads.dropDuplicates(["payload_id"])
    return pops.payload_rejections(distinct).unionByName(
        pops.item_rejections(pops.flight_items(distinct, latest_only=False))
    )


def run_flight_ingest(
    spark: SparkSession,
    landing_path: str,
    weather_payloads: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every landed file not yet processed, then stop (a restart with
    the same checkpoint resumes where this run ended).

    The weather lookup is folded once per run and checkpointed, so every
    micro-batch joins against the same materialised per-day table."""
    days = readings_by_day(pops.weather_readings(weather_payloads)).checkpoint()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = enrich_batch(batch, days).withColumn("batch_id", F.lit(batch_id))
            overwrite_batch(rows, table_path, "batch_id", ("dep_date",))
            rejected = quarantine_batch(batch).withColumn("batch_id", F.lit(batch_id))
            overwrite_batch(rejected, quarantine_path, "batch_id")
        finally:
            batch.unpersist()

    stream = (
        spark.readStream.schema(FLIGHT_PAYLOADS_DDL)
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


def read_flight_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed table as the batch load would have produced it: rows of
    the latest fetch of each page, each (payload_id, item_index) once."""
    if not path_exists(spark, table_path):
        raise FileNotFoundError(table_path)
    rows = spark.read.parquet(table_path)
    latest = pops.latest_fetch_rows(rows, pops.FLIGHT_PAGE_KEY, "item_index")
    return latest.select(*ENRICHED_COLUMNS, "dep_date")

"""Scoring service requests as they arrive.

The saved model is loaded once, before the stream starts, and reused by every
micro-batch. Each batch validates its requests, scores the accepted ones and
quarantines the rejected ones with their errors; both outputs go to the
batch's own partition, so a replayed batch overwrites rather than duplicates.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.modeling.requests import request_features, validate_requests
from aerolag.modeling.scoring import score
from aerolag.schemas import PREDICTION_REQUESTS_DDL
from aerolag.sources.sinks import overwrite_batch


def run_request_scoring(
    spark: SparkSession,
    landing_path: str,
    model: PipelineModel,
    predictions_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Score every landed request file not yet processed, then stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).persist()
        try:
            accepted = request_features(checked.filter(F.col("valid")).drop("valid", "errors"))
            scored = score(model, accepted, ("request_id",)).withColumn("batch_id", F.lit(batch_id))
            overwrite_batch(scored, predictions_path, "batch_id")
            rejected = checked.filter(~F.col("valid")).select("request_id", "errors").withColumn(
                "batch_id", F.lit(batch_id)
            )
            overwrite_batch(rejected, quarantine_path, "batch_id")
        finally:
            checked.unpersist()

    stream = (
        spark.readStream.schema(PREDICTION_REQUESTS_DDL)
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


def read_predictions(spark: SparkSession, predictions_path: str) -> DataFrame:
    """One prediction per request id."""
    return spark.read.parquet(predictions_path).dropDuplicates(["request_id"]).select("request_id", "prediction_delay")

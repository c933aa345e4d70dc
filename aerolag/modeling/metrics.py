"""Regression metrics in minutes, the units the delay models are evaluated in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.formats import clamp_non_negative


def regression_metrics(scored: DataFrame, label: str, prediction: str, digits: int | None = None) -> DataFrame:
    """One row: ``test_rows``, ``mean_squared_error``, ``mean_absolute_error``
    and ``r2_score`` over ``scored``.

    Labels and predictions are seconds; both are divided by 60 after
    predictions below 0 are set to 0 (labels are left alone). R² is
    1 - SSE / (sum of squares about the label mean); on a constant label it
    is 1 for a perfect fit and 0 otherwise. With ``digits`` the three metrics
    are rounded half-to-even. One global aggregation pass."""
    y = F.col(label) / 60.0
    p = clamp_non_negative(F.col(prediction)) / 60.0
    e = p - y
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.sum(F.abs(e)).alias("sae"),
        F.var_pop(y).alias("vy"),
    )
    sst = F.col("vy") * F.col("n")
    r2 = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when(sst == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1.0 - F.col("sse") / sst)
    )
    mse = F.col("sse") / F.col("n")
    mae = F.col("sae") / F.col("n")
    if digits is not None:
        mse, mae, r2 = F.bround(mse, digits), F.bround(mae, digits), F.bround(r2, digits)
    return agg.select(
        F.col("n").cast("long").alias("test_rows"),
        mse.alias("mean_squared_error"),
        mae.alias("mean_absolute_error"),
        r2.alias("r2_score"),
    )

"""Column functions, statistics and metrics on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolag.functions import (
    clamp_non_negative,
    format_hhmm,
    is_clean_code,
    parse_local,
    parse_utc,
    round_minutes,
    verdict,
    weekday_of,
)
from aerolag.modeling.metrics import regression_metrics
from aerolag.modeling.training import next_version
from aerolag.operators.reports import describe


def test_format_hhmm(spark):
    df = spark.createDataFrame([(5400.0,), (-90.0,), (360300.0,), (None,)], "s double")
    got = [r[0] for r in df.select(format_hhmm("s")).collect()]
    assert got == ["01:30", "-1:58", "100:05", None]


def test_round_verdict_clamp(spark):
    df = spark.createDataFrame([(7.5, 7.5), (60.0, 30.0), (-5.0, 1.0)], "p double, a double")
    rows = df.select(round_minutes("p"), verdict("p", "a"), clamp_non_negative("p")).collect()
    assert [r[1] for r in rows] == ["exact", "over", "under"]
    assert rows[0][0] == 0.12
    assert rows[2][2] == 0.0


def test_clean_codes(spark):
    codes = ["NAN", "NA", "N/A", "", " ", "\t", None, "ABC ", "abc"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    kept = [r[0] for r in df.filter(is_clean_code("c")).collect()]
    assert kept == ["NAN", "ABC ", "abc"]


def test_time_parsing(spark):
    df = spark.createDataFrame(
        [("2024-10-03T10:05", "2024-10-03T08:05Z"), ("2024-10-03T10:05:07", "2024-10-03T08:05:09Z"), ("2024-02-30T10:05", "junk"), (None, None)],
        "l string, u string",
    )
    rows = df.select(parse_local("l").alias("l"), parse_utc("u").alias("u")).collect()
    assert rows[0]["l"] == dt.datetime(2024, 10, 3, 10, 5)
    assert rows[1]["l"] == dt.datetime(2024, 10, 3, 10, 5, 7)
    assert rows[2]["l"] is None and rows[2]["u"] is None
    assert rows[0]["u"].replace(tzinfo=None) == dt.datetime(2024, 10, 3, 8, 5)


def test_weekday_convention(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 9, 30, 8, 0),)], "t timestamp_ntz")
    assert df.select(weekday_of("t"), weekday_of("t", 1)).first() == (0, 1)


def test_describe_quartiles_and_std(spark):
    df = spark.createDataFrame([(v * 60.0,) for v in (1, 2, 3, 10)], "ArrivalDelayDuration double").withColumn(
        "ArrivalDelayMinutes", F.col("ArrivalDelayDuration") / 60
    )
    for c in [
        "DepartureTempC", "DepartureHumidity", "DeparturePrecipMM", "DepartureWindKPH", "DepartureVisKM",
        "DepartureGustKPH", "ArrivalTempC", "ArrivalHumidity", "ArrivalPrecipMM", "ArrivalWindKPH",
        "ArrivalVisKM", "ArrivalGustKPH",
    ]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    df = df.withColumn("DepartureTimeLocal", F.lit(None).cast("timestamp_ntz")).withColumn(
        "ArrivalTimeLocal", F.lit(None).cast("timestamp_ntz")
    )
    row = describe(df).filter("column = 'ArrivalDelayMinutes'").first()
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 4.75)
    assert row["std"] == pytest.approx(4.0825, abs=1e-4)
    empty = describe(df).filter("column = 'DepartureTempC'").first()
    assert empty["count"] == 0 and empty["std"] is None


def test_regression_metrics_definition(spark):
    df = spark.createDataFrame([(60.0, -60.0), (120.0, 120.0), (180.0, 240.0)], "y double, p double")
    m = regression_metrics(df, "y", "p", digits=2).first()
    assert (m["mean_squared_error"], m["mean_absolute_error"], m["r2_score"]) == (0.67, 0.67, 0.0)
    const = spark.createDataFrame([(60.0, 60.0), (60.0, 60.0)], "y double, p double")
    assert regression_metrics(const, "y", "p").first()["r2_score"] == 1.0
    off = spark.createDataFrame([(60.0, 0.0), (60.0, 60.0)], "y double, p double")
    assert regression_metrics(off, "y", "p").first()["r2_score"] == 0.0


@pytest.mark.parametrize(
    "versions,expected", [([1, 2, 3, 4, 6], 5), ([], 1), ([1, 3], 2), ([2, 2, None], 1)]
)
def test_next_version(spark, versions, expected):
    runs = spark.createDataFrame([(v,) for v in versions], "version int")
    assert next_version(runs).first()["next_version"] == expected

"""Laws of the load, merge, split, de-duplication and validation jobs, and
checks on their physical plans."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerolag.modeling.requests import validate_requests
from aerolag.operators import flights as fops
from aerolag.plans import history, ingest, modeling, reports
from aerolag.schemas import PREDICTION_REQUESTS_DDL
from aerolag.session import path_exists
from aerolag.sources import flight_history, flight_payloads, weather_payloads


def test_append_twice_doubles_and_empty_writes_nothing(spark, small_dir, scratch):
    table = f"{scratch}/flights"
    fp, wp = flight_payloads(spark, small_dir), weather_payloads(spark, small_dir)
    first = ingest.ingest(fp, wp, table).count()
    ingest.ingest(fp, wp, table)
    assert spark.read.parquet(table).count() == 2 * first
    empty = ingest.ingest(fp.limit(0), wp, f"{scratch}/empty")
    assert empty.count() == 0
    assert not path_exists(spark, f"{scratch}/empty")


def _keys(df):
    return sorted((r[0], r[1]) for r in df.select("payload_id", "item_index").collect())


def test_resume_law(spark, medium_dir, scratch):
    fp, wp = flight_payloads(spark, medium_dir), weather_payloads(spark, medium_dir)
    stop = int(dt.datetime(2024, 11, 15, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    whole = ingest.enriched_batch(fp, wp)
    ledger = f"{scratch}/ledger"
    ingest.record_loaded(fp.filter(F.unix_micros("fetched_at") < F.lit(stop)), ledger)
    resumed = ingest.resume_ingest(fp, wp, f"{scratch}/flights", ledger)
    earlier_ids = fp.filter(F.unix_micros("fetched_at") < F.lit(stop)).select("payload_id").distinct()
    earlier = whole.join(earlier_ids, "payload_id", "left_semi")
    assert sorted(_keys(earlier) + _keys(resumed)) == _keys(whole)
    again = ingest.resume_ingest(fp, wp, f"{scratch}/flights", ledger)
    assert again.count() == 0


def test_resume_after_stop_before_ledger(spark, small_dir, scratch):
    fp, wp = flight_payloads(spark, small_dir), weather_payloads(spark, small_dir)
    stored = ingest.ingest(fp, wp, f"{scratch}/flights").count()
    assert ingest.resume_ingest(fp, wp, f"{scratch}/flights", f"{scratch}/ledger").count() == 0
    assert spark.read.parquet(f"{scratch}/flights").count() == stored


def test_merge_is_idempotent_and_replaces_batch_keys(spark, small_dir):
    stored = fops.flat_flight_view(flight_history(spark, small_dir))
    batch = ingest.pops.flatten_flight_payloads(flight_payloads(spark, small_dir), keep=("fetched_at",))
    merged = ingest.merge_batch(stored, batch)
    twice = ingest.merge_batch(stored, batch)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    key = ["FlightNumber", "DepartureAirport", "ArrivalAirport", "dep_date"]
    full = merged.filter(" AND ".join(f"{k} IS NOT NULL" for k in key))
    dup_batch = full.filter("origin = 'batch'").groupBy(*key).count().filter("count > 1").count()
    assert dup_batch == 0
    mixed = full.groupBy(*key).agg(F.countDistinct("origin").alias("o")).filter("o > 1").count()
    assert mixed == 0


def test_split_is_disjoint_and_complete(spark, small_dir):
    split = history.flight_history_split(spark, small_dir)
    parsed = flight_history(spark, small_dir).filter(fops.parse_local("DepartureTimeLocal").isNotNull()).count()
    assert split.count() == parsed
    assert split.select("doc_id").distinct().count() == parsed
    hist = fops.history_rows(flight_history(spark, small_dir)).count()
    hold = fops.holdout_rows(flight_history(spark, small_dir)).count()
    assert hist + hold == parsed


def test_dedupe_copies_sum_to_rows(spark, small_dir):
    out = history.dedupe_flight_history(spark, small_dir)
    assert out.agg(F.sum("copies")).first()[0] == flight_history(spark, small_dir).count()


def test_export_round_trip_and_date_pruning(spark, small_dir, scratch):
    path = f"{scratch}/flat"
    written = history.export_flat_flights_to(flight_history(spark, small_dir), path)
    n = written.count()
    assert n == flight_history(spark, small_dir).count()
    early = written.filter(F.col("dep_date") < F.lit(dt.date(2024, 9, 27)))
    hist_ids = fops.history_rows(flight_history(spark, small_dir)).select("doc_id")
    assert sorted(r[0] for r in early.select("doc_id").collect()) == sorted(r[0] for r in hist_ids.collect())
    plan = early._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dep_date" in plan
    rewritten = history.export_flat_flights_to(flight_history(spark, small_dir), path)
    assert rewritten.count() == n


def test_history_cutoff_reaches_the_scan(spark, small_dir):
    plan = fops.history_view(flight_history(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LessThan(DepartureTimeLocal,2024-09-27T00:00)" in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.avg_delay_by_arrival_condition,
        reports.describe_history,
        ingest.enrich_flights_weather,
        modeling.build_prediction_requests,
    ],
)
def test_plans_have_no_python_udf_or_cartesian_product(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_request_validation(spark):
    # Made-up request bodies for the test.
    good = {
        "DepartureAirport": "JFK", "ArrivalAirport": "IST", "DepartureCondition": "Clear", "ArrivalCondition": "Sunny",
        "DepartureTempC": 21.6, "DepartureHumidity": 54, "DeparturePrecipMM": 0.0, "DepartureWindKPH": 15.5,
        "DepartureVisKM": 10.0, "DepartureGustKPH": 21.8, "ArrivalTempC": 28.3, "ArrivalHumidity": 59,
        "ArrivalPrecipMM": 0.0, "ArrivalWindKPH": 25.2, "ArrivalVisKM": 10.0, "ArrivalGustKPH": 33.3,
        "DepartureHour": 0, "ArrivalHour": 17, "DepartureDayOfWeek": 5, "ArrivalDayOfWeek": 5,
        "DepartureMonth": 8, "ArrivalMonth": 8, "De": 8,
    }
    as_strings = dict(good, DepartureVisKM="5.0", DepartureHour="7", DepartureHumidity=48.0)
    bad = dict(good, DepartureTempC="N/A", ArrivalHour=3.5, DepartureAirport=12)
    del bad["ArrivalMonth"]
    rows = [
        (1, dt.datetime(2024, 11, 1), json.dumps(good)),
        (2, dt.datetime(2024, 11, 1), json.dumps(as_strings)),
        (3, dt.datetime(2024, 11, 1), json.dumps(bad)),
        (4, dt.datetime(2024, 11, 1), '{"DepartureAirport": "JF'),
        (5, dt.datetime(2024, 11, 1), ""),
    ]
    df = spark.createDataFrame(rows, PREDICTION_REQUESTS_DDL)
    out = {r["request_id"]: r for r in validate_requests(df).collect()}
    assert out[1]["valid"] and out[2]["valid"]
    assert out[2]["DepartureVisKM"] == 5.0 and out[2]["DepartureHour"] == 7 and out[2]["DepartureHumidity"] == 48
    assert out[3]["errors"] == ["ArrivalHour", "ArrivalMonth", "DepartureAirport", "DepartureTempC"]
    assert out[4]["errors"] == ["body"] and out[5]["errors"] == ["body"]


def test_approximate_quantiles_within_rank_error(spark, medium_dir):
    approx = {r["DepartureAirport"]: r for r in reports.approx_delay_quantiles_by_airport(spark, medium_dir).collect()}
    hist = fops.history_view(flight_history(spark, medium_dir))
    busiest = max(approx.values(), key=lambda r: r["flights"])
    values = sorted(
        r[0] for r in hist.filter(F.col("DepartureAirport") == busiest["DepartureAirport"]).select("ArrivalDelayMinutes").collect()
    )
    n = len(values)
    for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        v = busiest[col]
        lo = next(i for i, x in enumerate(values) if x == v)
        hi = max(i for i, x in enumerate(values) if x == v) + 1
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approximate_distinct_never_above_rows(spark, small_dir):
    out = reports.approx_distinct_flights_per_day(spark, small_dir)
    assert out.filter(F.col("distinct_flights") > F.col("rows")).count() == 0


def test_skip_existing_appends_only_new_flights(spark, small_dir, scratch):
    table = f"{scratch}/flights"
    fp, wp = flight_payloads(spark, small_dir), weather_payloads(spark, small_dir)
    first = ingest.ingest(fp, wp, table).count()
    assert ingest.ingest(fp, wp, table, skip_existing=True).count() == 0
    assert spark.read.parquet(table).count() == first


def test_airport_csv_keeps_tokens_and_file_order(spark, scratch):
    from aerolag.operators.airports import clean_airports
    from aerolag.sources.landing import read_airports_csv

    path = f"{scratch}/airports.csv"
    # A made-up airport list for the test.
    with open(path, "w") as f:
        f.write("IATA,Name\nNAN,Nan Field\nNA,Missing\n,Empty\n \t,Blank\nAAA,First\nAAA,Second\n")
    rows = read_airports_csv(spark, path).orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == list(range(6))
    kept = [(r["IATA"], r["Name"]) for r in clean_airports(read_airports_csv(spark, path)).orderBy("row_no").collect()]
    assert kept == [("NAN", "Nan Field"), ("AAA", "First"), ("AAA", "Second")]

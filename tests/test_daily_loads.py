"""The dated flight table against separate loads of everything landed by a day."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerolag.functions.times import utc_date
from aerolag.operators.versions import flight_versions, flights_after
from aerolag.plans.ingest import enriched_batch, run_daily_loads
from aerolag.sources import flight_payloads, weather_payloads

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def report(spark):
    return {r.run_date: r for r in run_daily_loads(spark, DATA).collect()}


def _keyed(flights):
    return {(r.payload_id, r.item_index): r for r in flights.collect()}


def test_table_after_each_day_equals_a_full_load(spark, report):
    flights, weather = flight_payloads(spark, DATA), weather_payloads(spark, DATA)
    versions = flight_versions(flights, weather).checkpoint()
    days = sorted(report)
    changed = [d for d in days if report[d].removed or report[d].reweathered]
    assert changed, "the sample has refetched pages and late weather"
    for day in {days[0], *changed[:2], changed[-1], days[-1]}:
        before, after = (
            _keyed(enriched_batch(*(p.filter(on(utc_date("fetched_at"))) for p in (flights, weather))))
            for on in (lambda d, day=day: d < F.lit(day), lambda d, day=day: d <= F.lit(day))
        )
        columns = next(iter(after.values())).__fields__ if after else []
        assert _keyed(flights_after(versions, day).select(*columns or ["payload_id", "item_index"])) == after
        both = before.keys() & after.keys()
        weathers = [(before[k][c], after[k][c]) for k in both for c in ("DepartureWeather", "ArrivalWeather")]
        moved = {k for k, (a, b) in zip([k for k in both for _ in range(2)], weathers, strict=True) if a != b}
        assert tuple(report[day])[1:] == (len(after.keys() - both), len(before.keys() - both), len(moved), len(after)), day
    assert flights_after(versions).count() == report[days[-1]].stored_rows


def test_totals_follow_from_changes(report):
    stored = 0
    for day in sorted(report):
        stored += report[day].added - report[day].removed
        assert report[day].stored_rows == stored

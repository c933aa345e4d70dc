"""The dashboard's stored tables against the jobs they are named after."""

from __future__ import annotations

from collections import Counter

import pytest

from aerolag.plans import dashboard


@pytest.fixture(scope="module")
def first(spark, small_dir):
    return {r.table_name: r.rows for r in dashboard.publish_dashboard_tables(spark, small_dir).collect()}


def test_refresh_replaces_the_tables(spark, small_dir, first):
    again = {r.table_name: r.rows for r in dashboard.publish_dashboard_tables(spark, small_dir).collect()}
    assert first == again and first.keys() == dashboard.TABLES.keys()
    for name in ("route_catalog", "avg_delay_by_arrival_airport", "compare_predictions"):
        stored, job = dashboard.dashboard_table(spark, small_dir, name), dashboard.TABLES[name](spark, small_dir)
        assert stored.columns == job.columns and Counter(stored.collect()) == Counter(job.collect()), name


def test_one_airports_page_is_a_part_of_the_stored_flights(spark, small_dir, first):
    page = dashboard.reports.flights_from_airport(spark, small_dir)
    stored = dashboard.dashboard_table(spark, small_dir, "flights_from_airport")
    airport = stored.join(page.select("doc_id"), "doc_id", "left_semi").select("DepartureAirport").distinct().collect()
    assert len(airport) == 1
    listed = stored.filter(stored.DepartureAirport == airport[0][0]).select(page.columns)
    assert Counter(listed.collect()) == Counter(page.collect())

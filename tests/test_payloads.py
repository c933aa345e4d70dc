"""Hand-worked cases for payload flattening, the delay formulas and the
nearest-weather lookup. All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from aerolag.functions.json import leaf, parse_body
from aerolag.operators import payloads as pops
from aerolag.schemas import FLIGHT_PAYLOADS_DDL, WEATHER_PAYLOADS_DDL
from aerolag.streaming.weather import read_weather_table, upsert_readings

T0 = dt.datetime(2024, 10, 3, 12, 0, tzinfo=dt.timezone.utc)


def _item(dep_sched, arr_sched, dep_act=None, arr_act=None, dep="AAA", arr="BBB", number="012"):
    d = {"AirportCode": dep, "ScheduledTimeLocal": {"DateTime": dep_sched}, "ScheduledTimeUTC": {"DateTime": dep_sched + "Z"}}
    a = {"AirportCode": arr, "ScheduledTimeLocal": {"DateTime": arr_sched}, "ScheduledTimeUTC": {"DateTime": arr_sched + "Z"}}
    if dep_act:
        d["ActualTimeLocal"] = {"DateTime": dep_act}
    if arr_act:
        a["ActualTimeLocal"] = {"DateTime": arr_act}
    return {"Departure": d, "Arrival": a, "MarketingCarrier": {"FlightNumber": number}}


def _payload(flight):
    return json.dumps({"FlightStatusResource": {"Flights": {"Flight": flight}}})


def _flight_rows(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_PAYLOADS_DDL)


def test_delay_formulas(spark):
    items = [
        _item("2024-10-03T10:00", "2024-10-03T12:00", "2024-10-03T10:20", "2024-10-03T12:30"),
        _item("2024-10-03T10:00", "2024-10-03T12:00"),
        _item("2024-10-03T10:00", "2024-10-03T12:00", arr_act="2024-10-03T12:30"),
    ]
    df = _flight_rows(spark, [(1, "AAA", dt.date(2024, 10, 3), 0, T0, 200, _payload(items))])
    out = {r["item_index"]: r for r in pops.flatten_flight_payloads(df).collect()}
    assert (out[0]["DepartureDelayDuration"], out[0]["ArrivalDelayDuration"]) == (-1200.0, 6000.0)
    assert (out[1]["DepartureDelayDuration"], out[1]["ArrivalDelayDuration"]) == (0.0, 0.0)
    assert out[1]["DepartureTimeLocal"] == dt.datetime(2024, 10, 3, 10, 0)
    assert (out[2]["DepartureDelayDuration"], out[2]["ArrivalDelayDuration"]) == (0.0, 7200.0)
    assert out[0]["source"] == "carrier_api" and out[0]["FlightNumber"] == "012"


def test_flight_list_shapes(spark):
    one = _item("2024-10-03T10:00", "2024-10-03T12:00")
    rows = [
        (1, "AAA", dt.date(2024, 10, 3), 0, T0, 200, _payload([one, one])),
        (2, "AAA", dt.date(2024, 10, 3), 1, T0, 200, _payload(one)),
        (3, "AAA", dt.date(2024, 10, 3), 2, T0, 200, _payload("not a list")),
        (4, "AAA", dt.date(2024, 10, 3), 3, T0, 200, json.dumps({"FlightStatusResource": {}})),
        (5, "AAA", dt.date(2024, 10, 3), 4, T0, 200, '{"FlightStatusResource": '),
        (6, "AAA", dt.date(2024, 10, 3), 5, T0, 503, None),
    ]
    counts = {}
    for r in pops.flatten_flight_payloads(_flight_rows(spark, rows)).collect():
        counts[r["payload_id"]] = counts.get(r["payload_id"], 0) + 1
    assert counts == {1: 2, 2: 1}
    reasons = {r["payload_id"]: r["reason"] for r in pops.quarantine_flight_payloads(_flight_rows(spark, rows)).collect()}
    assert reasons == {3: "no_flights", 4: "no_flights", 5: "bad_json", 6: "http_error"}


def test_latest_fetch_and_copies(spark):
    a = _item("2024-10-03T10:00", "2024-10-03T12:00")
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (1, "AAA", dt.date(2024, 10, 3), 0, T0, 200, _payload([a, a])),
        (2, "AAA", dt.date(2024, 10, 3), 0, later, 200, _payload([a])),
        (2, "AAA", dt.date(2024, 10, 3), 0, later, 200, _payload([a])),
        (3, "AAA", dt.date(2024, 10, 3), 1, T0, 200, _payload([a])),
        (4, "AAA", dt.date(2024, 10, 3), 1, later, 404, None),
    ]
    got = sorted((r["payload_id"], r["item_index"]) for r in pops.flatten_flight_payloads(_flight_rows(spark, rows)).collect())
    assert got == [(2, 0), (3, 0)]


def _weather(spark, hours, airport="AAA", day=dt.date(2024, 10, 3)):
    hour_list = [
        {"time": f"{day.isoformat()} {h:02d}:00", "temp_c": float(h), "humidity": 50, "condition": {"text": "Clear", "code": 1000}}
        for h in hours
    ]
    body = json.dumps({"forecast": {"forecastday": [{"hour": hour_list}]}})
    return spark.createDataFrame([(10, airport, day, T0, 200, body)], WEATHER_PAYLOADS_DDL)


def _flights_at(spark, times, arrivals=None):
    rows = []
    for i, t in enumerate(times):
        arr = arrivals[i] if arrivals else t
        rows.append((i, i, "012", "AAA", t, None, 0.0, "AAA", arr, None, 0.0, None, "carrier_api"))
    ddl = (
        "payload_id bigint, item_index int, FlightNumber string, DepartureAirport string, "
        "DepartureTimeLocal timestamp_ntz, DepartureTimeUTC timestamp, DepartureDelayDuration double, "
        "ArrivalAirport string, ArrivalTimeLocal timestamp_ntz, ArrivalTimeUTC timestamp, "
        "ArrivalDelayDuration double, AircraftCode string, source string"
    )
    return spark.createDataFrame(rows, ddl)


def test_actual_delay_formula(spark):
    items = [_item("2024-10-03T10:00", "2024-10-03T12:00", "2024-10-03T10:20", "2024-10-03T12:30")]
    df = _flight_rows(spark, [(1, "AAA", dt.date(2024, 10, 3), 0, T0, 200, _payload(items))])
    row = pops.flatten_flight_payloads(df, formula="actual").first()
    assert (row["DepartureDelayDuration"], row["ArrivalDelayDuration"]) == (1200.0, 1800.0)
    with pytest.raises(ValueError):
        pops.flatten_flight_payloads(df, formula="other")


def test_body_validity(spark):
    """Text after the body makes it invalid; a repeated key does not."""
    bodies = ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}] x', '{"a":1,"a":2}', ' {"a":3}\n', "", " ", None, "{"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    parsed = rows.select("n", leaf(parse_body("body"), "$.a", "int").alias("a"), parse_body("body").isNotNull().alias("valid"))
    found = {r["n"]: r["a"] for r in parsed.collect() if r["valid"]}
    assert found == {4: 2, 5: 3}


def _hours_body(hours):
    return json.dumps({"forecast": {"forecastday": [{"hour": hours}]}})


def test_refetch_changes(spark):
    def hour(h, temp, **more):
        return {"time": f"2024-10-03 {h:02}:00", "temp_c": temp, **more}

    day, later = dt.date(2024, 10, 3), T0 + dt.timedelta(hours=1)
    first = (1, "AAA", day, T0, 200, _hours_body([hour(0, 5), hour(1, 6), hour(1, 7), hour(2, 8), {"temp_c": 1}]))
    rows = [
        first,
        first,
        (2, "AAA", day, T0 + dt.timedelta(minutes=5), 200, _hours_body([])),
        (3, "AAA", day, later, 200, _hours_body([hour(0, 5.0), hour(1, 7), hour(3, 9)])),
        (4, "AAA", day, later + dt.timedelta(hours=1), 500, _hours_body([])),
        (5, "BBB", day, T0, 200, _hours_body([hour(0, 5)])),
        (5, "BBB", day, T0, 200, _hours_body([hour(0, 5)])),
        (6, "CCC", day, T0, 200, _hours_body([hour(0, 5)])),
        (7, "CCC", day, T0, 200, _hours_body([])),
    ]
    out = pops.refetch_changes(spark.createDataFrame(rows, WEATHER_PAYLOADS_DDL)).collect()
    assert sorted(map(tuple, out)) == [("AAA", day, 3, 1, 1, 1), ("CCC", day, 2, 0, 0, 1)]


def test_weather_table_starts_with_failed_responses(spark, scratch):
    day = dt.date(2024, 10, 3)
    batches = [
        [(1, "AAA", day, T0, 500, None)],
        [(2, "AAA", day, T0, 200, _hours_body([{"time": "2024-10-03 00:00", "temp_c": 5}]))],
    ]
    for rows in batches:
        upsert_readings(spark, spark.createDataFrame(rows, WEATHER_PAYLOADS_DDL), f"{scratch}/hours")
    assert [r["payload_id"] for r in read_weather_table(spark, f"{scratch}/hours").collect()] == [2]

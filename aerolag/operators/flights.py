"""Operators over the stored enriched flights (``flight_history``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.config import HISTORY_CUTOFF
from aerolag.functions.times import (
    hour_of,
    local_date,
    month_of,
    parse_local,
    parse_utc,
    weekday_of,
)

# Weather measures lifted from each stored reading: (reading field, column suffix).
WEATHER_COLUMNS = (
    ("temp_c", "TempC"),
    ("humidity", "Humidity"),
    ("precip_mm", "PrecipMM"),
    ("wind_kph", "WindKPH"),
    ("vis_km", "VisKM"),
    ("gust_kph", "GustKPH"),
)

SIDES = (("Departure", "departure"), ("Arrival", "arrival"))

# The six numeric measures per side, by their short metric names.
METRICS = ("temp_c", "humidity", "precip_mm", "wind_kph", "vis_km", "gust_kph")


def ntz_literal(t: _dt.datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{t.strftime('%Y-%m-%d %H:%M:%S')}'")


def flat_columns() -> list[Column]:
    """The flat view's columns over a ``flight_history`` row."""
    cols = [
        F.col("doc_id"),
        F.col("FlightNumber"),
        F.col("DepartureAirport"),
        F.col("ArrivalAirport"),
        parse_local("DepartureTimeLocal").alias("DepartureTimeLocal"),
        parse_local("ArrivalTimeLocal").alias("ArrivalTimeLocal"),
        F.col("ArrivalDelayDuration"),
        (F.col("ArrivalDelayDuration") / 60.0).alias("ArrivalDelayMinutes"),
    ]
    for side, _ in SIDES:
        for field, suffix in WEATHER_COLUMNS:
            cols.append(F.col(f"{side}Weather.{field}").alias(f"{side}{suffix}"))
        cols.append(F.col(f"{side}Weather.condition_text").alias(f"{side}Condition"))
    return cols


def flat_flight_view(flights: DataFrame) -> DataFrame:
    """One typed row per stored document: local times parsed as zone-less
    timestamps, the delay also in minutes (unrounded), and seven weather fields
    per side lifted to columns. A missing weather struct gives nulls."""
    return flights.select(*flat_columns())


def history_rows(flights: DataFrame, cutoff: _dt.datetime = HISTORY_CUTOFF) -> DataFrame:
    """Stored rows that departed before the cutoff (reports and training).

    The text bound reaches the parquet scan as a pushed filter; the typed
    comparison then decides exactly, so rows with unparsable times drop out."""
    return flights.filter((F.col("DepartureTimeLocal") < F.lit(_text(cutoff))) & (parse_local("DepartureTimeLocal") < ntz_literal(cutoff)))


def holdout_rows(flights: DataFrame, cutoff: _dt.datetime = HISTORY_CUTOFF) -> DataFrame:
    """Stored rows that departed at or after the cutoff (prediction)."""
    return flights.filter((F.col("DepartureTimeLocal") >= F.lit(_text(cutoff))) & (parse_local("DepartureTimeLocal") >= ntz_literal(cutoff)))


def _text(time: _dt.datetime) -> str:
    """A whole minute in the layout of stored local times; for valid texts, text
    order is time order."""
    return time.strftime("%Y-%m-%dT%H:%M")


def history_view(flights: DataFrame) -> DataFrame:
    return flat_flight_view(history_rows(flights))


def holdout_view(flights: DataFrame) -> DataFrame:
    return flat_flight_view(holdout_rows(flights))


def split_flights(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label each row 'history' or 'holdout' at the cutoff; a departure exactly
    at the cutoff is holdout and rows without a parsable time are left out.
    ``keep`` names extra columns to carry along."""
    t = parse_local("DepartureTimeLocal")
    return (
        flights.select("doc_id", t.alias("DepartureTimeLocal"), *keep)
        .filter(F.col("DepartureTimeLocal").isNotNull())
        .withColumn(
            "split",
            F.when(F.col("DepartureTimeLocal") < ntz_literal(HISTORY_CUTOFF), F.lit("history")).otherwise(
                F.lit("holdout")
            ),
        )
    )


def calendar_columns(dep_col: str = "DepartureTimeLocal", arr_col: str = "ArrivalTimeLocal", weekday_base: int = 0) -> list[Column]:
    """Hour, weekday (Monday = ``weekday_base``) and month at both ends."""
    return [
        hour_of(dep_col).alias("DepartureHour"),
        hour_of(arr_col).alias("ArrivalHour"),
        weekday_of(dep_col, weekday_base).alias("DepartureDayOfWeek"),
        weekday_of(arr_col, weekday_base).alias("ArrivalDayOfWeek"),
        month_of(dep_col).alias("DepartureMonth"),
        month_of(arr_col).alias("ArrivalMonth"),
    ]


def calendar_features(flights: DataFrame) -> DataFrame:
    """Calendar parts of every stored flight in the training convention."""
    flat = flights.select(
        "doc_id",
        parse_local("DepartureTimeLocal").alias("DepartureTimeLocal"),
        parse_local("ArrivalTimeLocal").alias("ArrivalTimeLocal"),
    )
    return flat.select("doc_id", *calendar_columns())


def retain_recent(flights: DataFrame, as_of: _dt.datetime, ttl_seconds: int) -> DataFrame:
    """Rows whose UTC departure is strictly later than ``as_of - ttl``.

    ``as_of`` is a UTC instant (naive values are read as UTC). Later times,
    even after ``as_of``, are kept; unparsable times are not."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    bound = as_of.astimezone(_dt.timezone.utc) - _dt.timedelta(seconds=ttl_seconds)
    # Any valid text of a later instant sorts at or after the minute prefix.
    text_bound = bound.strftime("%Y-%m-%dT%H:%M")
    epoch_bound = int(bound.timestamp())
    t = parse_utc("DepartureTimeUTC")
    return (
        flights.filter(F.col("DepartureTimeUTC") >= F.lit(text_bound))
        .select("doc_id", t.alias("DepartureTimeUTC"))
        .filter(F.unix_micros(F.col("DepartureTimeUTC")) > F.lit(epoch_bound * 1_000_000))
    )


def overnight_flights(flights: DataFrame) -> DataFrame:
    """Rows whose local arrival date differs from the local departure date."""
    dep = local_date(parse_local("DepartureTimeLocal"))
    arr = local_date(parse_local("ArrivalTimeLocal"))
    return (
        flights.select("doc_id", dep.alias("dep_date"), arr.alias("arr_date"))
        .filter(F.col("dep_date").isNotNull() & F.col("arr_date").isNotNull() & (F.col("dep_date") != F.col("arr_date")))
        .withColumn("day_shift", F.datediff("arr_date", "dep_date").cast("int"))
    )


def _content_columns(flights: DataFrame) -> list[str]:
    return [c for c in flights.columns if c not in ("doc_id", "inserted_at")]


def dedupe_flights(flights: DataFrame) -> DataFrame:
    """One row per group of copies (rows equal in every column but ``doc_id``
    and ``inserted_at``, nulls equal): the row with the earliest
    ``inserted_at``, ties to the smallest ``doc_id``, plus ``copies``.

    A single grouping: the partial aggregate keeps one candidate per group per
    task, so even a hot group never gathers its rows in one place."""
    content = _content_columns(flights)
    first = F.min(F.struct("inserted_at", "doc_id")).alias("_first")
    return (
        flights.groupBy(*content)
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(*content, "_first.doc_id", "_first.inserted_at", "copies")
        .select(*flights.columns, "copies")
    )


def duplicate_report(flights: DataFrame) -> DataFrame:
    """Natural keys (flight number, route, departure text) stored on two or
    more rows, with first and last load time and whether the rows differ in any
    column other than id and load time."""
    key = ["FlightNumber", "DepartureAirport", "ArrivalAirport", "DepartureTimeLocal"]
    content = F.struct(*[F.col(c) for c in _content_columns(flights)])
    return (
        flights.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("inserted_at").alias("first_inserted"),
            F.max("inserted_at").alias("last_inserted"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .filter(F.col("rows") >= 2)
        .select(*key, "rows", "first_inserted", "last_inserted", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing"))
    )

"""Stored flights as they change from one daily load to the next.

Pages are fetched again and weather lands late, so what the flight table should
hold depends on the day. Here every stored row carries the days for which it
holds, ``valid_from`` (included) to ``valid_until`` (excluded, null while it is
current). The table after the load of any day is then a filter, a refetched
page closes its earlier rows, and any number of days is brought up to date by
one plan instead of one load after the other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.times import local_date, utc_date
from aerolag.operators import payloads as pops
from aerolag.operators.weather import READING_FIELDS

_VALID = ("valid_from", "valid_until")


def holds_on(day, since: Column, until: Column) -> Column:
    return (since <= day) & (until.isNull() | (until > day))


def _fetches(payloads: DataFrame, key: tuple[str, ...], elements, index_col: str, value_col: str) -> DataFrame:
    """The elements of the fetch that counts for each ``key`` after every day's
    load, with the days for which it does."""
    landed = payloads.filter(F.col("fetched_at").isNotNull()).withColumn("valid_from", utc_date("fetched_at"))
    latest = pops.latest_elements(landed, (*key, "valid_from"), elements)
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from"))
    dated = latest.withColumn("valid_until", following)
    return dated.select("payload_id", *key, "fetched_at", *_VALID, F.posexplode("elements").alias(index_col, value_col))


def _weather_days(weather_pl: DataFrame) -> DataFrame:
    """All readings of each airport and day that ever counted, with their days."""
    hours = _fetches(weather_pl, pops.WEATHER_DAY_KEY, pops.weather_hours, "hour_index", "hour")
    readings = pops.typed_readings(hours, _VALID).filter(F.col("time").isNotNull() & F.col("airport").isNotNull())
    entry = F.struct(F.struct(*READING_FIELDS).alias("reading"), "payload_id", "hour_index", *_VALID)
    return readings.groupBy("airport", local_date("time").alias("day")).agg(F.collect_list(entry).alias("readings"))


def _nearest_on(day: Column, readings: Column, target: Column) -> Column:
    """The reading nearest to ``target`` among those that hold on a day, with
    the ties of the load job: earlier reading, larger payload, first listed."""
    ranked = F.transform(
        F.filter(readings, lambda r: holds_on(day, r["valid_from"], r["valid_until"])),
        lambda r: F.struct(
            F.abs(F.timestamp_diff("SECOND", r["reading"]["time"], target)).alias("distance"),
            r["reading"]["time"].alias("time"),
            (-r["payload_id"]).alias("payload"),
            r["hour_index"].alias("place"),
            r["reading"].alias("reading"),
        ),
    )
    return F.when(target.isNotNull(), F.array_min(ranked)["reading"])


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _weather_versions() -> Column:
    """The weather of a flight from the day it is stored: one entry for each
    day on which the weather at either end becomes different."""
    since, until = F.col("valid_from"), F.col("valid_until")
    days = [F.col(f"{end}.{d}") for end in ("_departure", "_arrival") for d in _VALID]
    changes = F.filter(F.concat(*days), lambda d: (d > since) & (until.isNull() | (d < until)))
    every = F.transform(
        F.array_sort(F.array_distinct(F.concat(F.array(since), changes))),
        lambda day: F.struct(
            day.alias("valid_from"),
            _nearest_on(day, F.col("_departure"), F.col("DepartureTimeLocal")).alias("DepartureWeather"),
            _nearest_on(day, F.col("_arrival"), F.col("ArrivalTimeLocal")).alias("ArrivalWeather"),
        ),
    )

    def same(a: Column, b: Column) -> Column:
        return a["DepartureWeather"].eqNullSafe(b["DepartureWeather"]) & a["ArrivalWeather"].eqNullSafe(b["ArrivalWeather"])

    different = _let(every, lambda all_: F.filter(all_, lambda v, i: (i == 0) | ~same(v, F.get(all_, i - 1))))
    return _let(
        different,
        lambda kept: F.transform(
            kept,
            lambda v, i: F.struct(
                v["DepartureWeather"].alias("DepartureWeather"),
                v["ArrivalWeather"].alias("ArrivalWeather"),
                v["valid_from"].alias("valid_from"),
                F.coalesce(F.get(kept, i + 1)["valid_from"], until).alias("valid_until"),
                (i == 0).alias("opens"),
                ((i == F.size(kept) - 1) & until.isNotNull()).alias("closes"),
            ),
        ),
    )


def flight_versions(flight_pl: DataFrame, weather_pl: DataFrame) -> DataFrame:
    """Every row that the flight table holds after some day's load, with the
    nearest weather at both ends and the days for which it is stored.

    ``opens`` marks the first version of a flight and ``closes`` the last one
    before a refetched page replaces it; a version between them differs from
    the one before in its weather. A payload id stands for one fetch; payloads
    without a fetch time are never loaded."""
    items = _fetches(flight_pl, pops.FLIGHT_PAGE_KEY, pops.flight_list, "item_index", "item")
    flights = pops.flight_records(items, keep=_VALID).withColumn("dep_date", local_date("DepartureTimeLocal"))
    days = _weather_days(weather_pl)
    for airport, end in (("DepartureAirport", "_departure"), ("ArrivalAirport", "_arrival")):
        lookup = days.select(F.col("airport").alias(airport), F.col("day").alias("dep_date"), F.col("readings").alias(end))
        flights = flights.join(lookup, [airport, "dep_date"], "left")
    none = F.array().cast(days.schema["readings"].dataType)
    flights = flights.withColumns({end: F.coalesce(end, none) for end in ("_departure", "_arrival")})
    kept = [c for c in flights.columns if c not in (*_VALID, "_departure", "_arrival")]
    return flights.select(*kept, F.inline(_weather_versions()))


def flights_after(versions: DataFrame, day: _dt.date | None = None) -> DataFrame:
    """The flight table after the load of ``day``, or the current one."""
    holds = F.col("valid_until").isNull() if day is None else holds_on(F.lit(day), F.col("valid_from"), F.col("valid_until"))
    return versions.filter(holds).drop(*_VALID, "opens", "closes")


def daily_changes(versions: DataFrame, run_days: DataFrame) -> DataFrame:
    """What the load of each day in ``run_days(run_date)`` changed: flights
    ``added``, ``removed`` and ``reweathered``, and the ``stored_rows`` after it."""
    opened = F.struct(F.col("valid_from").alias("run_date"), F.col("opens").alias("added"), F.lit(False).alias("removed"), (~F.col("opens")).alias("reweathered"))
    closed = F.struct(F.col("valid_until").alias("run_date"), F.lit(False).alias("added"), F.col("closes").alias("removed"), F.lit(False).alias("reweathered"))
    kinds = ("added", "removed", "reweathered")
    changes = versions.select(F.inline(F.array(opened, closed))).groupBy("run_date").agg(*[F.count_if(k).alias(k) for k in kinds])
    per_day = run_days.join(changes, "run_date", "left").fillna(0, kinds)
    # One row a day: the running total fits one task whatever the table's size.
    so_far = Window.partitionBy(F.lit(1)).orderBy("run_date")
    return per_day.select("run_date", *kinds, F.sum(F.col("added") - F.col("removed")).over(so_far).alias("stored_rows"))

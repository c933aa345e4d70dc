"""The load job and its relatives: flatten landed responses, attach the
nearest weather, append to the stored table, resume after a stop, quarantine
bad payloads, upsert a batch, and report on the landing feeds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.functions.times import local_date, parse_reading_time, utc_date
from aerolag.functions.json import leaf, parse_body
from aerolag.operators import payloads as pops
from aerolag.operators.flights import flat_flight_view
from aerolag.operators.versions import daily_changes, flight_versions
from aerolag.operators.weather import enrich_flights, weather_request_keys as request_keys
from aerolag.plans.common import derived_path
from aerolag.session import path_exists, run_dir
from aerolag.sources import (
    append_partitioned,
    flight_history,
    flight_payloads,
    publish_table,
    weather_payloads,
)
from aerolag.sources.landing import read_landing_files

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


def flatten_flight_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.flatten_flight_payloads(flight_payloads(spark, data_dir))


def flatten_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.flatten_weather_payloads(weather_payloads(spark, data_dir))


def enriched_batch(flight_pl: DataFrame, weather_pl: DataFrame, arrival_day: str = "departure") -> DataFrame:
    """Flights of the landed flight payloads with the nearest weather at both
    ends, plus ``dep_date`` (local departure date)."""
    flights = pops.flatten_flight_payloads(flight_pl)
    readings = pops.weather_readings(weather_pl)
    out = enrich_flights(flights, readings, arrival_day).select(*ENRICHED_COLUMNS)
    return out.withColumn("dep_date", local_date("DepartureTimeLocal"))


def enrich_flights_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_batch(flight_payloads(spark, data_dir), weather_payloads(spark, data_dir)).drop("dep_date")


def enrich_flights_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_batch(
        flight_payloads(spark, data_dir), weather_payloads(spark, data_dir), arrival_day="arrival"
    ).drop("dep_date")


def ingest(flight_pl: DataFrame, weather_pl: DataFrame, table_path: str, skip_existing: bool = False) -> DataFrame:
    """Load landed payloads into the enriched flight table at ``table_path``
    (appended, partitioned by ``dep_date``) and return the appended rows.

    Appending the same landing twice stores its rows twice, as the project's
    loader always did; ``skip_existing=True`` first removes the flights whose
    (payload_id, item_index) the table already holds (an anti join).

    The batch is checkpointed to the shared checkpoint folder before it is
    written, so the write and the returned rows come from one computation and a
    lost executor only recomputes its own partitions. An empty batch writes
    nothing."""
    batch = enriched_batch(flight_pl, weather_pl)
    spark = flight_pl.sparkSession
    if skip_existing and path_exists(spark, table_path):
        stored = spark.read.parquet(table_path).select("payload_id", "item_index")
        batch = batch.join(stored, ["payload_id", "item_index"], "left_anti")
    batch = batch.checkpoint()
    append_partitioned(batch, table_path)
    return batch


def ingest_flight_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(
        flight_payloads(spark, data_dir),
        weather_payloads(spark, data_dir),
        derived_path(spark, data_dir, "enriched_flights"),
    )


def ingest_landing_files(spark: SparkSession, flight_dir: str, weather_dir: str, table_path: str) -> DataFrame:
    """The load job from raw files: read the landed JSON responses of both
    feeds, enrich the flights and append them to the table at ``table_path``;
    returns the appended rows (none for an empty folder)."""
    return ingest(read_landing_files(spark, flight_dir, "flight"), read_landing_files(spark, weather_dir, "weather"), table_path)


LEDGER_DDL = "payload_id bigint, airport string, request_date date, page int, fetched_at timestamp, counts boolean, loaded_at timestamp"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The fetches already loaded (empty when nothing was loaded yet)."""
    if path_exists(spark, ledger_path):
        return spark.read.schema(LEDGER_DDL).parquet(ledger_path)
    return spark.createDataFrame([], LEDGER_DDL)


def record_loaded(payloads: DataFrame, ledger_path: str) -> None:
    """Append processed fetches to the load ledger: their page, when they were
    fetched and whether they count (status 200 with a valid body)."""
    counts = (F.col("http_status") == 200) & parse_body("payload").isNotNull()
    (
        payloads.select("payload_id", *pops.FLIGHT_PAGE_KEY, "fetched_at", counts.alias("counts"))
        .distinct()
        .withColumn("loaded_at", F.current_timestamp())
        .write.mode("append")
        .parquet(ledger_path)
    )


def current_flights(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """The stored flights without those of superseded fetches.

    A page that was fetched again keeps its earlier rows in the append-only
    table; the ledger tells which fetch of each page is the latest that counts,
    and only its rows are returned. So after any series of resumed loads the
    result has the flights of one load over everything, in whatever order the
    fetches were loaded."""
    latest = (
        read_ledger(spark, ledger_path)
        .filter("counts")
        .groupBy(*pops.FLIGHT_PAGE_KEY)
        .agg(F.max(F.struct("fetched_at", "payload_id")).alias("_w"))
        .select("_w.payload_id")
    )
    return spark.read.parquet(table_path).join(latest, "payload_id", "left_semi")


def resume_ingest(flight_pl: DataFrame, weather_pl: DataFrame, table_path: str, ledger_path: str) -> DataFrame:
    """Restartable load: skip payloads the ledger lists as loaded, load the
    rest, then record them. A run that stopped between storing rows and
    recording them left rows that the ledger does not know; those are found in
    the table and not stored again. Landed fetches only ever arrive later than
    loaded ones, so the latest-fetch rule applied to the new payloads alone
    picks the same fetch as over the whole landing set. The rows of the fetches
    they supersede stay stored; :func:`current_flights` leaves them out."""
    spark = flight_pl.sparkSession
    loaded = read_ledger(spark, ledger_path).select("payload_id")
    pending = flight_pl.join(loaded, "payload_id", "left_anti")
    appended = ingest(pending, weather_pl, table_path, skip_existing=True)
    record_loaded(pending, ledger_path)
    return appended


def run_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loads of all days on which anything landed, and what each changed.

    The flight table is written with the days for which each row holds, so it
    is current after every day's load: refetched pages replace their earlier
    rows and late weather reaches stored flights. ``flights_after`` reads it as
    of any day."""
    flights, weather = flight_payloads(spark, data_dir), weather_payloads(spark, data_dir)
    path = publish_table(flight_versions(flights, weather), f"{run_dir(spark, 'daily-loads')}/flights")
    landed = flights.select("fetched_at").union(weather.select("fetched_at")).filter(F.col("fetched_at").isNotNull())
    return daily_changes(spark.read.parquet(path), landed.select(utc_date("fetched_at").alias("run_date")).distinct())


def quarantine_flight_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected payloads and items with their reason, written as a quarantine table."""
    rejected = pops.quarantine_flight_payloads(flight_payloads(spark, data_dir))
    path = publish_table(rejected, f"{run_dir(spark, 'quarantine')}/flight_payloads")
    return spark.read.schema("payload_id bigint, item_index int, reason string").parquet(path)


def weather_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_keys(pops.flatten_flight_payloads(flight_payloads(spark, data_dir)))


def pending_requests(flight_pl: DataFrame, weather_pl: DataFrame) -> DataFrame:
    """What the loader must fetch next: flight pages whose every fetch failed,
    and airport-days whose weather the landed flights need but never got."""
    pages = pops.fetch_states(flight_pl, pops.FLIGHT_PAGE_KEY).filter(~F.col("good"))
    days = pops.fetch_states(weather_pl, pops.WEATHER_DAY_KEY).withColumnRenamed("request_date", "day")
    needed = request_keys(pops.flatten_flight_payloads(flight_pl))
    missing = needed.join(days, ["airport", "day"], "left").filter(~F.coalesce("good", F.lit(False)))
    return pages.select(
        F.lit("flight").alias("feed"), "airport", F.col("request_date").alias("day"), "page", "attempts", "last_status"
    ).unionByName(
        missing.select(
            F.lit("weather").alias("feed"),
            "airport",
            "day",
            F.lit(None).cast("int").alias("page"),
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            "last_status",
        )
    )


def pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_requests(flight_payloads(spark, data_dir), weather_payloads(spark, data_dir))


def weather_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.refetch_changes(weather_payloads(spark, data_dir))


MERGE_COLUMNS = (
    "FlightNumber",
    "DepartureAirport",
    "ArrivalAirport",
    "dep_date",
    "origin",
    "doc_id",
    "payload_id",
    "item_index",
    "DepartureTimeLocal",
    "ArrivalDelayDuration",
)
_MERGE_KEY = ("FlightNumber", "DepartureAirport", "ArrivalAirport", "dep_date")


def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert flight rows by (flight number, route, local departure date).

    ``stored``: flat rows with ``doc_id``; ``batch``: flight records with
    ``payload_id``, ``item_index`` and ``fetched_at``. Per key present in the
    batch, the batch row of the latest fetch (then larger payload_id, then
    larger item_index) replaces every stored row; other keys keep their stored
    rows; rows with a null key part are kept untouched. The batch winner is a
    max over a struct, partially aggregated per task."""
    key_ok = F.lit(True)
    for k in _MERGE_KEY:
        key_ok = key_ok & F.col(k).isNotNull()

    s = stored.withColumn("dep_date", local_date("DepartureTimeLocal")).select(
        *_MERGE_KEY,
        F.lit("stored").alias("origin"),
        "doc_id",
        F.lit(None).cast("bigint").alias("payload_id"),
        F.lit(None).cast("int").alias("item_index"),
        "DepartureTimeLocal",
        "ArrivalDelayDuration",
    )
    b = batch.withColumn("dep_date", local_date("DepartureTimeLocal"))
    winners = (
        b.filter(key_ok)
        .groupBy(*_MERGE_KEY)
        .agg(
            F.max(
                F.struct("fetched_at", "payload_id", "item_index", "DepartureTimeLocal", "ArrivalDelayDuration")
            ).alias("_w")
        )
        .select(
            *_MERGE_KEY,
            F.lit("batch").alias("origin"),
            F.lit(None).cast("string").alias("doc_id"),
            "_w.payload_id",
            "_w.item_index",
            "_w.DepartureTimeLocal",
            "_w.ArrivalDelayDuration",
        )
    )
    batch_loose = b.filter(~key_ok).select(
        *_MERGE_KEY,
        F.lit("batch").alias("origin"),
        F.lit(None).cast("string").alias("doc_id"),
        "payload_id",
        "item_index",
        "DepartureTimeLocal",
        "ArrivalDelayDuration",
    )
    kept = s.filter(key_ok).join(winners.select(*_MERGE_KEY), list(_MERGE_KEY), "left_anti")
    return (
        kept.unionByName(s.filter(~key_ok))
        .unionByName(winners)
        .unionByName(batch_loose)
        .select(*MERGE_COLUMNS)
    )


def merge_flight_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed batch into the stored flights and publish the merged
    table atomically (a rerun gives the same table)."""
    stored = flat_flight_view(flight_history(spark, data_dir))
    batch = pops.flatten_flight_payloads(flight_payloads(spark, data_dir), keep=("fetched_at",))
    merged = merge_batch(stored, batch)
    path = publish_table(merged, f"{run_dir(spark, 'merge')}/flights")
    return spark.read.parquet(path).select(*MERGE_COLUMNS)


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.feed_health(flight_payloads(spark, data_dir), "flight").unionByName(
        pops.feed_health(weather_payloads(spark, data_dir), "weather")
    )


def landing_lag(payloads: DataFrame, feed: str) -> DataFrame:
    """Distinct payloads per whole-day lag between the described day and the
    UTC landing date, with each lag's share of the feed."""
    lag = F.datediff(utc_date("fetched_at"), F.col("request_date")).cast("int")
    per_lag = (
        payloads.select("payload_id", "request_date", "fetched_at")
        .dropDuplicates(["payload_id"])
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("payloads"))
    )
    total = F.sum("payloads").over(Window.partitionBy(F.lit(1)))
    return per_lag.select(
        F.lit(feed).alias("feed"), "lag_days", "payloads", (F.col("payloads") / total).alias("share")
    )


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_lag(flight_payloads(spark, data_dir), "flight").unionByName(
        landing_lag(weather_payloads(spark, data_dir), "weather")
    )


def _reading_time(h):
    return parse_reading_time(leaf(h, "$.time", "string"))


def missing_hours(payloads: DataFrame) -> DataFrame:
    """Airport-days whose used weather response lacks some of the 24 hours.

    The hours of each response (those dated on its request date) are reduced
    to a small array before any shuffle; the used response per airport-day is
    then a max over (fetched_at, payload_id) of the counting responses,
    partially aggregated. Non-counting responses are masked inside the
    aggregate rather than filtered out before it, so the body is parsed once."""
    parsed = payloads.select(
        "airport", "request_date", "fetched_at", "payload_id", "http_status", parse_body("payload").alias("_b")
    )
    counts = (F.col("http_status") == 200) & F.col("_b").isNotNull()
    hours = F.coalesce(pops.weather_hours(F.col("_b")), F.array().cast("array<variant>"))
    present = F.array_distinct(
        F.transform(
            F.filter(hours, lambda h: F.to_date(_reading_time(h)) == F.col("request_date")),
            lambda h: F.hour(_reading_time(h)),
        )
    )
    used = (
        parsed.select(
            "airport",
            "request_date",
            F.when(counts, F.struct("fetched_at", "payload_id", present.alias("_hours"))).alias("_r"),
        )
        .groupBy("airport", "request_date")
        .agg(F.max("_r").alias("_u"))
        .filter(F.col("_u").isNotNull())
    )
    missing = F.array_except(F.sequence(F.lit(0), F.lit(23)), F.col("_u._hours"))
    return (
        used.select(
            "airport",
            F.col("request_date").alias("day"),
            F.size("_u._hours").cast("int").alias("hours_present"),
            missing.alias("missing"),
        )
        .filter(F.col("hours_present") < 24)
    )


def missing_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_hours(weather_payloads(spark, data_dir))


def condition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = pops.flatten_weather_payloads(weather_payloads(spark, data_dir))
    return readings.groupBy("condition_code", "condition_text").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("airport").alias("airports")
    )


def count_if(c):
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def weather_coverage(enriched: DataFrame) -> DataFrame:
    has_dep = F.col("DepartureWeather").isNotNull()
    has_arr = F.col("ArrivalWeather").isNotNull()
    return (
        enriched.filter(F.col("DepartureAirport").isNotNull())
        .groupBy("DepartureAirport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            count_if(has_dep).alias("with_departure_weather"),
            count_if(has_arr).alias("with_arrival_weather"),
            count_if(has_dep & has_arr).alias("with_both"),
        )
    )


def weather_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_coverage(enrich_flights_weather(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names).

_LOCAL_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}})?') "
    "THEN try_strptime({c}, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END"
)
_UTC_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}})?Z') "
    "THEN try_strptime({c}, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ']) END"
)
_READING_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:\\d{{2}})?') "
    "THEN try_strptime({c}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END"
)


def _leaf(path: str) -> str:
    return f"json_extract_string(item, '{path}')"


FLIGHT_ITEMS_SQL = """
WITH p AS (SELECT DISTINCT * FROM flight_payloads),
counting AS (SELECT * FROM p WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)),
latest AS (SELECT * FROM counting QUALIFY row_number() OVER (
  PARTITION BY airport, request_date, page ORDER BY fetched_at DESC, payload_id DESC) = 1),
fl AS (SELECT payload_id, json_extract(payload, '$.FlightStatusResource.Flights.Flight') AS f FROM latest)
SELECT payload_id, CAST(i AS INTEGER) AS item_index, json_extract(f, '$[' || i || ']') AS item
FROM fl, range(CAST(json_array_length(f) AS BIGINT)) t(i) WHERE json_type(f) = 'ARRAY'
UNION ALL
SELECT payload_id, 0 AS item_index, f AS item FROM fl WHERE json_type(f) = 'OBJECT'
"""

_DEP_ACT = _leaf("$.Departure.ActualTimeLocal.DateTime")
_DEP_SCHED = _leaf("$.Departure.ScheduledTimeLocal.DateTime")
_ARR_ACT = _leaf("$.Arrival.ActualTimeLocal.DateTime")
_ARR_SCHED = _leaf("$.Arrival.ScheduledTimeLocal.DateTime")
_DEP_EFF = _LOCAL_SQL.format(c=f"coalesce({_DEP_ACT}, {_DEP_SCHED})")
_ARR_EFF = _LOCAL_SQL.format(c=f"coalesce({_ARR_ACT}, {_ARR_SCHED})")

FLATTEN_FLIGHT_PAYLOADS_SQL = f"""
SELECT payload_id, item_index,
  {_leaf('$.MarketingCarrier.FlightNumber')} AS FlightNumber,
  {_leaf('$.Departure.AirportCode')} AS DepartureAirport,
  {_DEP_EFF} AS DepartureTimeLocal,
  {_UTC_SQL.format(c=f"coalesce({_leaf('$.Departure.ActualTimeUTC.DateTime')}, {_leaf('$.Departure.ScheduledTimeUTC.DateTime')})")} AS DepartureTimeUTC,
  CASE WHEN {_DEP_ACT} IS NULL THEN 0.0 ELSE CAST(date_diff('second', {_LOCAL_SQL.format(c=_DEP_ACT)}, {_LOCAL_SQL.format(c=_DEP_SCHED)}) AS DOUBLE) END AS DepartureDelayDuration,
  {_leaf('$.Arrival.AirportCode')} AS ArrivalAirport,
  {_ARR_EFF} AS ArrivalTimeLocal,
  {_UTC_SQL.format(c=f"coalesce({_leaf('$.Arrival.ActualTimeUTC.DateTime')}, {_leaf('$.Arrival.ScheduledTimeUTC.DateTime')})")} AS ArrivalTimeUTC,
  CASE WHEN {_ARR_ACT} IS NULL THEN 0.0 ELSE CAST(date_diff('second', {_DEP_EFF}, {_LOCAL_SQL.format(c=_ARR_SCHED)}) AS DOUBLE) END AS ArrivalDelayDuration,
  {_leaf('$.Equipment.AircraftCode')} AS AircraftCode,
  'carrier_api' AS source
FROM ({FLIGHT_ITEMS_SQL})
"""

_HOUR = "json_extract(hs, '$[' || i || ']')"

WEATHER_READINGS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM weather_payloads),
counting AS (SELECT * FROM p WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)),
latest AS (SELECT * FROM counting QUALIFY row_number() OVER (
  PARTITION BY airport, request_date ORDER BY fetched_at DESC, payload_id DESC) = 1),
h AS (SELECT airport, payload_id, json_extract(payload, '$.forecast.forecastday[0].hour') AS hs FROM latest),
r AS (SELECT airport, payload_id, CAST(i AS INTEGER) AS hour_index, {_HOUR} AS hr
      FROM h, range(CAST(json_array_length(hs) AS BIGINT)) t(i) WHERE json_type(hs) = 'ARRAY')
SELECT airport,
  {_READING_SQL.format(c="json_extract_string(hr, '$.time')")} AS time,
  TRY_CAST(json_extract_string(hr, '$.temp_c') AS DOUBLE) AS temp_c,
  TRY_CAST(json_extract_string(hr, '$.humidity') AS INTEGER) AS humidity,
  TRY_CAST(json_extract_string(hr, '$.precip_mm') AS DOUBLE) AS precip_mm,
  TRY_CAST(json_extract_string(hr, '$.wind_kph') AS DOUBLE) AS wind_kph,
  coalesce(json_extract_string(hr, '$.condition.text'), 'N/A') AS condition_text,
  TRY_CAST(json_extract_string(hr, '$.condition.code') AS INTEGER) AS condition_code,
  TRY_CAST(json_extract_string(hr, '$.vis_km') AS DOUBLE) AS vis_km,
  TRY_CAST(json_extract_string(hr, '$.gust_kph') AS DOUBLE) AS gust_kph,
  payload_id, hour_index
FROM r
"""

FLATTEN_WEATHER_PAYLOADS_SQL = f"""
SELECT airport, time, temp_c, humidity, precip_mm, wind_kph, condition_text, condition_code, vis_km, gust_kph, payload_id
FROM ({WEATHER_READINGS_SQL})
"""


def _nearest_sql(side: str, airport: str, day: str, target: str) -> str:
    return f"""
{side} AS (
  SELECT f.payload_id, f.item_index,
    struct_pack(time := r.time, temp_c := r.temp_c, humidity := r.humidity, precip_mm := r.precip_mm,
      wind_kph := r.wind_kph, condition_text := r.condition_text, condition_code := r.condition_code,
      vis_km := r.vis_km, gust_kph := r.gust_kph) AS w
  FROM f JOIN r ON r.airport = f.{airport} AND CAST(r.time AS DATE) = CAST(f.{day} AS DATE)
  WHERE f.{target} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.payload_id, f.item_index
    ORDER BY abs(date_diff('second', r.time, f.{target})), r.time, r.payload_id DESC, r.hour_index) = 1)"""


def _enrich_sql(arrival_day: str) -> str:
    return f"""
WITH f AS ({FLATTEN_FLIGHT_PAYLOADS_SQL}),
r AS (SELECT * FROM ({WEATHER_READINGS_SQL}) WHERE time IS NOT NULL),
{_nearest_sql('d', 'DepartureAirport', 'DepartureTimeLocal', 'DepartureTimeLocal')},
{_nearest_sql('a', 'ArrivalAirport', arrival_day, 'ArrivalTimeLocal')}
SELECT f.*, d.w AS DepartureWeather, a.w AS ArrivalWeather
FROM f LEFT JOIN d USING (payload_id, item_index) LEFT JOIN a USING (payload_id, item_index)
"""


ENRICH_FLIGHTS_WEATHER_SQL = _enrich_sql("DepartureTimeLocal")
ENRICH_FLIGHTS_ARRIVAL_DAY_SQL = _enrich_sql("ArrivalTimeLocal")

INGEST_FLIGHT_PAYLOADS_SQL = (
    f"SELECT *, CAST(DepartureTimeLocal AS DATE) AS dep_date FROM ({ENRICH_FLIGHTS_WEATHER_SQL})"
)

WEATHER_REQUEST_KEYS_SQL = f"""
SELECT DISTINCT airport, day FROM (
  SELECT DepartureAirport AS airport, CAST(DepartureTimeLocal AS DATE) AS day FROM ({FLATTEN_FLIGHT_PAYLOADS_SQL})
  UNION ALL
  SELECT ArrivalAirport AS airport, CAST(DepartureTimeLocal AS DATE) AS day FROM ({FLATTEN_FLIGHT_PAYLOADS_SQL}))
WHERE airport IS NOT NULL AND day IS NOT NULL
"""

PENDING_FETCHES_SQL = f"""
WITH tries AS (
  SELECT 'flight' AS feed, airport, request_date AS day, page, payload_id, fetched_at, http_status, payload FROM flight_payloads
  UNION ALL
  SELECT 'weather', airport, request_date, NULL, payload_id, fetched_at, http_status, payload FROM weather_payloads),
states AS (
  SELECT feed, airport, day, page, count(DISTINCT payload_id) AS attempts,
    last(http_status ORDER BY fetched_at, payload_id) AS last_status,
    bool_or(coalesce(http_status = 200 AND payload IS NOT NULL AND json_valid(payload), false)) AS good
  FROM tries GROUP BY ALL)
SELECT feed, airport, day, page, attempts, last_status FROM states WHERE feed = 'flight' AND NOT good
UNION ALL
SELECT 'weather', k.airport, k.day, NULL, coalesce(s.attempts, 0), s.last_status
FROM ({WEATHER_REQUEST_KEYS_SQL}) k
LEFT JOIN (SELECT * FROM states WHERE feed = 'weather') s ON s.airport = k.airport AND s.day = k.day
WHERE NOT coalesce(s.good, false)
"""

CONDITION_CATALOG_SQL = f"""
SELECT condition_code, condition_text, count(*) AS readings, count(DISTINCT airport) AS airports
FROM ({FLATTEN_WEATHER_PAYLOADS_SQL}) GROUP BY 1, 2
"""

WEATHER_COVERAGE_REPORT_SQL = f"""
SELECT DepartureAirport, count(*) AS flights,
  CAST(sum(CASE WHEN DepartureWeather IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS with_departure_weather,
  CAST(sum(CASE WHEN ArrivalWeather IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS with_arrival_weather,
  CAST(sum(CASE WHEN DepartureWeather IS NOT NULL AND ArrivalWeather IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS with_both
FROM ({ENRICH_FLIGHTS_WEATHER_SQL}) WHERE DepartureAirport IS NOT NULL GROUP BY 1
"""


def _lag_sql(table: str, feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, lag_days, count(*) AS payloads, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT payload_id, CAST(CAST(timezone('UTC', fetched_at) AS DATE) - request_date AS INTEGER) AS lag_days FROM {table})
GROUP BY lag_days
"""


LATE_LANDING_REPORT_SQL = _lag_sql("flight_payloads", "flight") + " UNION ALL " + _lag_sql("weather_payloads", "weather")

MISSING_WEATHER_HOURS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM weather_payloads),
counting AS (SELECT * FROM p WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)),
latest AS (SELECT * FROM counting QUALIFY row_number() OVER (
  PARTITION BY airport, request_date ORDER BY fetched_at DESC, payload_id DESC) = 1),
h AS (SELECT airport, request_date, json_extract(payload, '$.forecast.forecastday[0].hour') AS hs FROM latest),
r AS (SELECT airport, request_date, {_READING_SQL.format(c="json_extract_string(hs, '$[' || i || '].time')")} AS t
      FROM h, range(CAST(json_array_length(hs) AS BIGINT)) t(i) WHERE json_type(hs) = 'ARRAY'),
present AS (SELECT airport, request_date, count(DISTINCT hour(t)) AS n, list(DISTINCT CAST(hour(t) AS INTEGER)) AS hrs
            FROM r WHERE t IS NOT NULL AND CAST(t AS DATE) = request_date GROUP BY 1, 2)
SELECT l.airport, l.request_date AS day, CAST(coalesce(p.n, 0) AS INTEGER) AS hours_present,
  list_filter(CAST(range(24) AS INTEGER[]), lambda x: NOT list_contains(coalesce(p.hrs, CAST([] AS INTEGER[])), x)) AS missing
FROM latest l LEFT JOIN present p USING (airport, request_date)
WHERE coalesce(p.n, 0) < 24
"""


def _health_sql(table: str, feed: str, items_path: str, single_object: bool) -> str:
    count_object = "WHEN json_type(x) = 'OBJECT' THEN 1" if single_object else ""
    return f"""
SELECT '{feed}' AS feed, request_date, count(*) AS payloads,
  CAST(sum(CASE WHEN http_status <> 200 THEN 1 ELSE 0 END) AS BIGINT) AS http_error,
  CAST(sum(CASE WHEN http_status = 200 AND NOT ok THEN 1 ELSE 0 END) AS BIGINT) AS bad_body,
  CAST(sum(CASE WHEN http_status = 200 AND ok AND n = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty,
  CAST(sum(CASE WHEN http_status = 200 AND ok AND n > 0 THEN 1 ELSE 0 END) AS BIGINT) AS usable,
  CAST(sum(CASE WHEN http_status = 200 AND ok AND n > 0 THEN n ELSE 0 END) AS BIGINT) AS items
FROM (SELECT *, CASE WHEN NOT ok THEN 0 WHEN json_type(x) = 'ARRAY' THEN json_array_length(x) {count_object} ELSE 0 END AS n
      FROM (SELECT request_date, http_status, coalesce(json_valid(payload), false) AS ok,
              CASE WHEN coalesce(json_valid(payload), false) THEN json_extract(payload, '{items_path}') END AS x
            FROM (SELECT DISTINCT payload_id, request_date, http_status, payload FROM {table})))
GROUP BY request_date
"""


PAYLOAD_QUALITY_REPORT_SQL = (
    _health_sql("flight_payloads", "flight", "$.FlightStatusResource.Flights.Flight", True)
    + " UNION ALL "
    + _health_sql("weather_payloads", "weather", "$.forecast.forecastday[0].hour", False)
)

_FLIGHT_NODE = "json_extract(payload, '$.FlightStatusResource.Flights.Flight')"

QUARANTINE_FLIGHT_PAYLOADS_SQL = f"""
SELECT * FROM (
  SELECT payload_id, CAST(NULL AS INTEGER) AS item_index,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN payload IS NULL OR trim(payload) = '' THEN 'empty_body'
         WHEN NOT json_valid(payload) THEN 'bad_json'
         WHEN {_FLIGHT_NODE} IS NULL OR json_type({_FLIGHT_NODE}) NOT IN ('ARRAY', 'OBJECT') THEN 'no_flights' END AS reason
  FROM (SELECT DISTINCT payload_id, http_status, payload FROM flight_payloads))
WHERE reason IS NOT NULL
UNION ALL
SELECT payload_id, item_index, 'bad_item' AS reason FROM ({FLIGHT_ITEMS_SQL})
WHERE {_leaf('$.Departure.AirportCode')} IS NULL OR {_leaf('$.Arrival.AirportCode')} IS NULL
   OR ({_LOCAL_SQL.format(c=_DEP_SCHED)}) IS NULL OR ({_LOCAL_SQL.format(c=_ARR_SCHED)}) IS NULL
"""

_KEY_SET = "FlightNumber IS NOT NULL AND DepartureAirport IS NOT NULL AND ArrivalAirport IS NOT NULL AND dep_date IS NOT NULL"

MERGE_FLIGHT_BATCH_SQL = f"""
WITH s AS (
  SELECT FlightNumber, DepartureAirport, ArrivalAirport, CAST(DepartureTimeLocal AS DATE) AS dep_date,
    doc_id, DepartureTimeLocal, ArrivalDelayDuration
  FROM (SELECT doc_id, FlightNumber, DepartureAirport, ArrivalAirport, ArrivalDelayDuration,
          {_LOCAL_SQL.format(c="DepartureTimeLocal")} AS DepartureTimeLocal FROM flight_history)),
b AS (
  SELECT f.*, p.fetched_at, CAST(f.DepartureTimeLocal AS DATE) AS dep_date
  FROM ({FLATTEN_FLIGHT_PAYLOADS_SQL}) f
  JOIN (SELECT DISTINCT payload_id, fetched_at FROM flight_payloads) p USING (payload_id)),
win AS (
  SELECT * FROM b WHERE {_KEY_SET}
  QUALIFY row_number() OVER (PARTITION BY FlightNumber, DepartureAirport, ArrivalAirport, dep_date
    ORDER BY fetched_at DESC, payload_id DESC, item_index DESC) = 1)
SELECT FlightNumber, DepartureAirport, ArrivalAirport, dep_date, 'stored' AS origin, doc_id,
  CAST(NULL AS BIGINT) AS payload_id, CAST(NULL AS INTEGER) AS item_index, DepartureTimeLocal, ArrivalDelayDuration
FROM s WHERE NOT ({_KEY_SET}) OR NOT EXISTS (
  SELECT 1 FROM win w WHERE w.FlightNumber = s.FlightNumber AND w.DepartureAirport = s.DepartureAirport
    AND w.ArrivalAirport = s.ArrivalAirport AND w.dep_date = s.dep_date)
UNION ALL
SELECT FlightNumber, DepartureAirport, ArrivalAirport, dep_date, 'batch' AS origin, CAST(NULL AS VARCHAR) AS doc_id,
  payload_id, item_index, DepartureTimeLocal, ArrivalDelayDuration FROM win
UNION ALL
SELECT FlightNumber, DepartureAirport, ArrivalAirport, dep_date, 'batch' AS origin, CAST(NULL AS VARCHAR) AS doc_id,
  payload_id, item_index, DepartureTimeLocal, ArrivalDelayDuration FROM b WHERE NOT ({_KEY_SET})
"""

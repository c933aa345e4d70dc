"""Jobs over the stored enriched flights: the flat view, the history/holdout
split, the partitioned export, de-duplication and retention."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.config import RETENTION_SECONDS
from aerolag.functions.times import local_date
from aerolag.operators import flights as ops
from aerolag.plans.common import derived_path
from aerolag.session import run_dir
from aerolag.sources import flight_history, publish_table

FLAT_VIEW_DDL = (
    "doc_id string, FlightNumber string, DepartureAirport string, ArrivalAirport string, "
    "DepartureTimeLocal timestamp_ntz, ArrivalTimeLocal timestamp_ntz, ArrivalDelayDuration double, "
    "ArrivalDelayMinutes double, DepartureTempC double, DepartureHumidity int, DeparturePrecipMM double, "
    "DepartureWindKPH double, DepartureVisKM double, DepartureGustKPH double, DepartureCondition string, "
    "ArrivalTempC double, ArrivalHumidity int, ArrivalPrecipMM double, ArrivalWindKPH double, "
    "ArrivalVisKM double, ArrivalGustKPH double, ArrivalCondition string, dep_date date"
)

# Retention instant of the store's expiry rule.
RETENTION_AS_OF = _dt.datetime(2024, 10, 31, 12, 0, 0, tzinfo=_dt.timezone.utc)


def flat_flight_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents as typed flat rows (reloaded copies stay)."""
    return ops.flat_flight_view(flight_history(spark, data_dir))


def flight_history_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row labelled history or holdout at the cutoff."""
    return ops.split_flights(flight_history(spark, data_dir))


def export_flat_flights_to(flights: DataFrame, path: str) -> DataFrame:
    """Write the flat view partitioned by local departure date, replacing any
    earlier export at ``path`` (a rerun gives the same table), and return the
    written table. Reports filtering on ``dep_date`` then read only the
    matching date folders.

    Rows are clustered by date before the write, so each date folder gets few
    files; adaptive execution splits a date that is larger than one task's
    share over as many writers as its size needs."""
    flat = ops.flat_flight_view(flights).withColumn("dep_date", local_date("DepartureTimeLocal"))
    flat.hint("rebalance", "dep_date").write.mode("overwrite").partitionBy("dep_date").parquet(path)
    spark = flights.sparkSession
    return spark.read.schema(FLAT_VIEW_DDL).parquet(path)


def export_flat_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_flat_flights_to(flight_history(spark, data_dir), derived_path(spark, data_dir, "flat_flights"))


def dedupe_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one document per group of reload copies and write the result as a
    new table; returns each kept ``doc_id`` with its number of copies."""
    kept = ops.dedupe_flights(flight_history(spark, data_dir))
    path = publish_table(kept, f"{run_dir(spark, 'dedupe')}/flight_history")
    return spark.read.parquet(path).select("doc_id", "copies")


def duplicate_flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_report(flight_history(spark, data_dir))


def retain_recent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows departing (UTC) within the retention window before the as-of instant."""
    return ops.retain_recent(flight_history(spark, data_dir), RETENTION_AS_OF, RETENTION_SECONDS)


def overnight_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.overnight_flights(flight_history(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.calendar_features(flight_history(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names).

PARSE_LOCAL_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}})?') "
    "THEN try_strptime({c}, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END"
)


def parse_local_sql(c: str) -> str:
    return PARSE_LOCAL_SQL.format(c=c)


FLAT_FLIGHT_VIEW_SQL = f"""
SELECT doc_id, FlightNumber, DepartureAirport, ArrivalAirport,
  {parse_local_sql('DepartureTimeLocal')} AS DepartureTimeLocal,
  {parse_local_sql('ArrivalTimeLocal')} AS ArrivalTimeLocal,
  ArrivalDelayDuration, ArrivalDelayDuration / 60.0 AS ArrivalDelayMinutes,
  DepartureWeather.temp_c AS DepartureTempC, DepartureWeather.humidity AS DepartureHumidity,
  DepartureWeather.precip_mm AS DeparturePrecipMM, DepartureWeather.wind_kph AS DepartureWindKPH,
  DepartureWeather.vis_km AS DepartureVisKM, DepartureWeather.gust_kph AS DepartureGustKPH,
  DepartureWeather.condition_text AS DepartureCondition,
  ArrivalWeather.temp_c AS ArrivalTempC, ArrivalWeather.humidity AS ArrivalHumidity,
  ArrivalWeather.precip_mm AS ArrivalPrecipMM, ArrivalWeather.wind_kph AS ArrivalWindKPH,
  ArrivalWeather.vis_km AS ArrivalVisKM, ArrivalWeather.gust_kph AS ArrivalGustKPH,
  ArrivalWeather.condition_text AS ArrivalCondition
FROM flight_history
"""

HISTORY_SQL = f"SELECT * FROM ({FLAT_FLIGHT_VIEW_SQL}) WHERE DepartureTimeLocal < TIMESTAMP '2024-09-27 00:00:00'"
HOLDOUT_SQL = f"SELECT * FROM ({FLAT_FLIGHT_VIEW_SQL}) WHERE DepartureTimeLocal >= TIMESTAMP '2024-09-27 00:00:00'"

FLIGHT_HISTORY_SPLIT_SQL = f"""
SELECT doc_id, DepartureTimeLocal,
  CASE WHEN DepartureTimeLocal < TIMESTAMP '2024-09-27 00:00:00' THEN 'history' ELSE 'holdout' END AS split
FROM ({FLAT_FLIGHT_VIEW_SQL}) WHERE DepartureTimeLocal IS NOT NULL
"""

EXPORT_FLAT_FLIGHTS_SQL = f"SELECT *, CAST(DepartureTimeLocal AS DATE) AS dep_date FROM ({FLAT_FLIGHT_VIEW_SQL})"

DEDUPE_FLIGHT_HISTORY_SQL = """
SELECT arg_min(doc_id, (inserted_at, doc_id)) AS doc_id, count(*) AS copies
FROM flight_history
GROUP BY FlightNumber, DepartureAirport, DepartureTimeLocal, DepartureTimeUTC, DepartureDelayDuration,
  ArrivalAirport, ArrivalTimeLocal, ArrivalTimeUTC, ArrivalDelayDuration, AircraftCode, source,
  DepartureWeather, ArrivalWeather
"""

DUPLICATE_FLIGHT_REPORT_SQL = """
SELECT FlightNumber, DepartureAirport, ArrivalAirport, DepartureTimeLocal, count(*) AS rows,
  min(inserted_at) AS first_inserted, max(inserted_at) AS last_inserted,
  count(DISTINCT (DepartureTimeUTC, DepartureDelayDuration, ArrivalTimeLocal, ArrivalTimeUTC,
    ArrivalDelayDuration, AircraftCode, source, DepartureWeather, ArrivalWeather)) > 1 AS differing
FROM flight_history
GROUP BY FlightNumber, DepartureAirport, ArrivalAirport, DepartureTimeLocal
HAVING count(*) >= 2
"""

RETAIN_RECENT_FLIGHTS_SQL = """
SELECT doc_id, t AS DepartureTimeUTC FROM (
  SELECT doc_id, CASE WHEN regexp_full_match(DepartureTimeUTC, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2})?Z')
    THEN try_strptime(DepartureTimeUTC, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ']) END AS t
  FROM flight_history)
WHERE t > TIMESTAMP '2024-10-31 11:00:00'
"""

OVERNIGHT_FLIGHTS_SQL = f"""
SELECT doc_id, CAST(DepartureTimeLocal AS DATE) AS dep_date, CAST(ArrivalTimeLocal AS DATE) AS arr_date,
  CAST(CAST(ArrivalTimeLocal AS DATE) - CAST(DepartureTimeLocal AS DATE) AS INTEGER) AS day_shift
FROM ({FLAT_FLIGHT_VIEW_SQL})
WHERE DepartureTimeLocal IS NOT NULL AND ArrivalTimeLocal IS NOT NULL
  AND CAST(DepartureTimeLocal AS DATE) <> CAST(ArrivalTimeLocal AS DATE)
"""

CALENDAR_FEATURES_SQL = f"""
SELECT doc_id,
  CAST(hour(DepartureTimeLocal) AS INTEGER) AS DepartureHour, CAST(hour(ArrivalTimeLocal) AS INTEGER) AS ArrivalHour,
  CAST(isodow(DepartureTimeLocal) - 1 AS INTEGER) AS DepartureDayOfWeek,
  CAST(isodow(ArrivalTimeLocal) - 1 AS INTEGER) AS ArrivalDayOfWeek,
  CAST(month(DepartureTimeLocal) AS INTEGER) AS DepartureMonth, CAST(month(ArrivalTimeLocal) AS INTEGER) AS ArrivalMonth
FROM ({FLAT_FLIGHT_VIEW_SQL})
"""

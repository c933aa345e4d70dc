"""Dashboard reports over the history (before the cutoff) and holdout flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.times import parse_local
from aerolag.operators import flights as fops
from aerolag.operators import reports as ops
from aerolag.operators.airports import airport_names
from aerolag.plans.history import FLAT_FLIGHT_VIEW_SQL, HISTORY_SQL, HOLDOUT_SQL, parse_local_sql
from aerolag.sources import airports, flight_history


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fops.history_view(flight_history(spark, data_dir))


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return fops.holdout_view(flight_history(spark, data_dir))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_names(airports(spark, data_dir))


def describe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.describe(_history(spark, data_dir))


def approx_describe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.describe(_history(spark, data_dir), approx=True)


def avg_delay_by_arrival_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_delay_by_airport(_history(spark, data_dir), _names(spark, data_dir), "ArrivalAirport")


def avg_delay_by_departure_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_delay_by_airport(_history(spark, data_dir), _names(spark, data_dir), "DepartureAirport")


def arrival_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late flights really arrive at each airport."""
    return ops.arrival_punctuality(_history(spark, data_dir))


def avg_delay_by_departure_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_delay_by_condition(_history(spark, data_dir), "Departure")


def avg_delay_by_arrival_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_delay_by_condition(_history(spark, data_dir), "Arrival")


def weather_delay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weather_delay_points(_history(spark, data_dir))


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weather_delay_correlation(_history(spark, data_dir))


def served_departure_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    split = fops.split_flights(flight_history(spark, data_dir), keep=("DepartureAirport",))
    return ops.served_departure_airports(split, _names(spark, data_dir))


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_catalog(_holdout(spark, data_dir), _names(spark, data_dir))


def flights_from_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """History flights of the busiest departure airport."""
    history = _history(spark, data_dir)
    return ops.flights_from(history, ops.busiest_departure(history))


def route_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_dates(_holdout(spark, data_dir))


def route_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_times(_holdout(spark, data_dir))


def first_flight_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fops.holdout_rows(flight_history(spark, data_dir)).select(
        "doc_id",
        "FlightNumber",
        "DepartureAirport",
        "ArrivalAirport",
        parse_local("DepartureTimeLocal").alias("DepartureTimeLocal"),
        "ArrivalDelayDuration",
        "inserted_at",
    )
    return ops.first_flight_per_slot(rows)


def weather_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weather_comparison(fops.holdout_rows(flight_history(spark, data_dir)))


def daily_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_delay_by_airport(fops.flat_flight_view(flight_history(spark, data_dir)))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_delay_summary(_history(spark, data_dir))


def condition_pair_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.condition_pair_delay(_history(spark, data_dir))


def route_condition_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which routes weather hurts most."""
    return ops.route_condition_delay(_history(spark, data_dir))


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_delay_profile(_history(spark, data_dir))


def aircraft_type_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.aircraft_type_delay(fops.history_rows(flight_history(spark, data_dir)))


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_delayed_routes(_history(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delay_histogram(_history(spark, data_dir))


def approx_delay_quantiles_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_delay_quantiles(_history(spark, data_dir))


def approx_distinct_flights_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_flights_per_day(fops.flat_flight_view(flight_history(spark, data_dir)))


# Reference SQL (DuckDB, tables registered as views under their names).

CLEAN_CODE_SQL = "IATA IS NOT NULL AND IATA NOT IN ('NA', 'N/A') AND regexp_matches(IATA, '\\S')"

AIRPORT_NAMES_SQL = f"""
SELECT IATA, arg_max(Name, row_no) AS Name, max(row_no) AS row_no
FROM airports WHERE {CLEAN_CODE_SQL} GROUP BY IATA
"""


def _avg_by_airport_sql(code: str) -> str:
    return f"""
SELECT g.airport, n.Name AS name, g.flights, g.avg_delay_minutes FROM (
  SELECT {code} AS airport, count(*) AS flights, avg(ArrivalDelayMinutes) AS avg_delay_minutes
  FROM ({HISTORY_SQL}) WHERE {code} IS NOT NULL GROUP BY {code}) g
LEFT JOIN ({AIRPORT_NAMES_SQL}) n ON n.IATA = g.airport
"""


AVG_DELAY_BY_ARRIVAL_AIRPORT_SQL = _avg_by_airport_sql("ArrivalAirport")
AVG_DELAY_BY_DEPARTURE_AIRPORT_SQL = _avg_by_airport_sql("DepartureAirport")


ARRIVAL_PUNCTUALITY_SQL = f"""
WITH known AS (
  SELECT ArrivalAirport, CASE WHEN ArrivalDelayDuration <> 0 THEN
    (epoch(ArrivalTimeLocal) - (epoch(DepartureTimeLocal) + ArrivalDelayDuration)) / 60 END AS late
  FROM ({HISTORY_SQL}))
SELECT ArrivalAirport, count(*) AS flights, count(late) AS arrived,
  count(*) FILTER (late >= 15) AS late_flights, avg(late) AS avg_delay_minutes
FROM known GROUP BY ArrivalAirport
"""


def _avg_by_condition_sql(side: str) -> str:
    return f"""
SELECT {side}Condition AS condition, count(*) AS flights, avg(ArrivalDelayMinutes) AS avg_delay_minutes
FROM ({HISTORY_SQL}) WHERE {side}Condition IS NOT NULL GROUP BY {side}Condition
"""


AVG_DELAY_BY_DEPARTURE_CONDITION_SQL = _avg_by_condition_sql("Departure")
AVG_DELAY_BY_ARRIVAL_CONDITION_SQL = _avg_by_condition_sql("Arrival")

_DESCRIBED = [
    "ArrivalDelayMinutes",
    "DepartureTempC",
    "DepartureHumidity",
    "DeparturePrecipMM",
    "DepartureWindKPH",
    "DepartureVisKM",
    "DepartureGustKPH",
    "ArrivalTempC",
    "ArrivalHumidity",
    "ArrivalPrecipMM",
    "ArrivalWindKPH",
    "ArrivalVisKM",
    "ArrivalGustKPH",
]


def _describe_sql() -> str:
    parts = []
    for c in _DESCRIBED:
        parts.append(
            f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
            f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
            f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM h"
        )
    for c in ("DepartureTimeLocal", "ArrivalTimeLocal"):
        e = f"CAST(epoch({c}) AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column, count({e}) AS count, avg({e}) AS mean, CAST(NULL AS DOUBLE) AS std, "
            f"min({e}) AS min, quantile_cont({e}, 0.25) AS q25, quantile_cont({e}, 0.5) AS q50, "
            f"quantile_cont({e}, 0.75) AS q75, max({e}) AS max FROM h"
        )
    return f"WITH h AS ({HISTORY_SQL}) " + " UNION ALL ".join(parts)


DESCRIBE_HISTORY_SQL = _describe_sql()

_METRIC_COLUMNS = [("temp_c", "TempC"), ("humidity", "Humidity"), ("precip_mm", "PrecipMM"),
                   ("wind_kph", "WindKPH"), ("vis_km", "VisKM"), ("gust_kph", "GustKPH")]


def _points_sql() -> str:
    parts = []
    for side, side_name in (("Departure", "departure"), ("Arrival", "arrival")):
        for metric, suffix in _METRIC_COLUMNS:
            parts.append(
                f"SELECT doc_id, '{side_name}' AS side, '{metric}' AS metric, CAST({side}{suffix} AS DOUBLE) AS value, "
                f"ArrivalDelayMinutes AS delay_minutes FROM h WHERE {side}{suffix} IS NOT NULL"
            )
    return f"WITH h AS ({HISTORY_SQL}) " + " UNION ALL ".join(parts)


WEATHER_DELAY_POINTS_SQL = _points_sql()


def _correlation_sql() -> str:
    parts = []
    for side, side_name in (("Departure", "departure"), ("Arrival", "arrival")):
        for metric, suffix in _METRIC_COLUMNS:
            v = f"CAST({side}{suffix} AS DOUBLE)"
            parts.append(
                f"SELECT '{side_name}' AS side, '{metric}' AS metric, count({v}) AS pairs, "
                f"CASE WHEN count({v}) >= 2 AND var_pop({v}) > 0 AND var_pop(CASE WHEN {v} IS NOT NULL THEN ArrivalDelayMinutes END) > 0 "
                f"THEN corr({v}, ArrivalDelayMinutes) END AS correlation FROM h"
            )
    return f"WITH h AS ({HISTORY_SQL}) " + " UNION ALL ".join(parts)


WEATHER_DELAY_CORRELATION_SQL = _correlation_sql()

SERVED_DEPARTURE_AIRPORTS_SQL = f"""
SELECT n.IATA, n.Name,
  sum(CASE WHEN f.DepartureTimeLocal < TIMESTAMP '2024-09-27 00:00:00' THEN 1 ELSE 0 END) AS history_departures,
  sum(CASE WHEN f.DepartureTimeLocal >= TIMESTAMP '2024-09-27 00:00:00' THEN 1 ELSE 0 END) AS holdout_departures
FROM ({FLAT_FLIGHT_VIEW_SQL}) f JOIN ({AIRPORT_NAMES_SQL}) n ON n.IATA = f.DepartureAirport
WHERE f.DepartureTimeLocal IS NOT NULL
GROUP BY n.IATA, n.Name
"""

ROUTE_CATALOG_SQL = f"""
SELECT r.origin, r.destination, o.Name AS origin_name, d.Name AS destination_name, r.flights, r.first_date, r.last_date
FROM (SELECT DepartureAirport AS origin, ArrivalAirport AS destination, count(*) AS flights,
        min(CAST(DepartureTimeLocal AS DATE)) AS first_date, max(CAST(DepartureTimeLocal AS DATE)) AS last_date
      FROM ({HOLDOUT_SQL}) GROUP BY 1, 2) r
LEFT JOIN ({AIRPORT_NAMES_SQL}) o ON o.IATA = r.origin
LEFT JOIN ({AIRPORT_NAMES_SQL}) d ON d.IATA = r.destination
"""

FLIGHTS_FROM_AIRPORT_SQL = f"""
WITH h AS ({HISTORY_SQL}),
busiest AS (SELECT DepartureAirport AS airport FROM h WHERE DepartureAirport IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1)
SELECT doc_id, FlightNumber, ArrivalAirport, DepartureTimeLocal, ArrivalDelayMinutes AS delay_minutes
FROM h WHERE DepartureAirport = (SELECT airport FROM busiest)
"""

ROUTE_DATES_SQL = f"SELECT DISTINCT DepartureAirport, ArrivalAirport, CAST(DepartureTimeLocal AS DATE) AS dep_date FROM ({HOLDOUT_SQL})"

ROUTE_TIMES_SQL = f"""
SELECT DISTINCT DepartureAirport, ArrivalAirport, CAST(DepartureTimeLocal AS DATE) AS dep_date,
  strftime(DepartureTimeLocal, '%H:%M:%S') AS dep_time FROM ({HOLDOUT_SQL})
"""

FIRST_FLIGHT_PER_SLOT_SQL = f"""
SELECT DepartureAirport, ArrivalAirport, dep_date, dep_time,
  arg_min(doc_id, (inserted_at, doc_id)) AS doc_id,
  arg_min(FlightNumber, (inserted_at, doc_id)) AS FlightNumber,
  arg_min(ArrivalDelayDuration, (inserted_at, doc_id)) AS ArrivalDelayDuration
FROM (SELECT h.*, CAST(h.DepartureTimeLocal AS DATE) AS dep_date, strftime(h.DepartureTimeLocal, '%H:%M:%S') AS dep_time,
        f.inserted_at FROM ({HOLDOUT_SQL}) h JOIN flight_history f USING (doc_id))
GROUP BY 1, 2, 3, 4
"""

DAILY_DELAY_BY_AIRPORT_SQL = f"""
SELECT DepartureAirport, CAST(DepartureTimeLocal AS DATE) AS dep_date, count(*) AS flights,
  avg(ArrivalDelayMinutes) AS avg_delay_minutes, max(ArrivalDelayMinutes) AS max_delay_minutes,
  sum(CASE WHEN ArrivalDelayDuration = 0 THEN 1 ELSE 0 END) AS zero_delay_flights
FROM ({FLAT_FLIGHT_VIEW_SQL}) WHERE DepartureTimeLocal IS NOT NULL GROUP BY 1, 2
"""

ROUTE_DELAY_SUMMARY_SQL = f"""
SELECT DepartureAirport, ArrivalAirport, count(*) AS flights, avg(ArrivalDelayMinutes) AS avg_delay_minutes,
  quantile_cont(ArrivalDelayMinutes, 0.5) AS median_delay_minutes,
  min(ArrivalDelayMinutes) AS min_delay_minutes, max(ArrivalDelayMinutes) AS max_delay_minutes
FROM ({HISTORY_SQL}) GROUP BY 1, 2
"""

CONDITION_PAIR_DELAY_SQL = f"""
SELECT DepartureCondition, ArrivalCondition, count(*) AS flights, avg(ArrivalDelayMinutes) AS avg_delay_minutes
FROM ({HISTORY_SQL}) WHERE DepartureCondition IS NOT NULL AND ArrivalCondition IS NOT NULL GROUP BY 1, 2
"""

ROUTE_CONDITION_DELAY_SQL = f"""
SELECT c.DepartureAirport, c.ArrivalAirport, c.ArrivalCondition, c.flights, c.avg_delay_minutes, r.route_avg_delay_minutes
FROM (SELECT DepartureAirport, ArrivalAirport, ArrivalCondition, count(*) AS flights, avg(ArrivalDelayMinutes) AS avg_delay_minutes
      FROM ({HISTORY_SQL}) WHERE ArrivalCondition IS NOT NULL GROUP BY 1, 2, 3) c
JOIN (SELECT DepartureAirport, ArrivalAirport, avg(ArrivalDelayMinutes) AS route_avg_delay_minutes
      FROM ({HISTORY_SQL}) GROUP BY 1, 2) r USING (DepartureAirport, ArrivalAirport)
"""

HOURLY_DELAY_PROFILE_SQL = f"""
SELECT CAST(isodow(DepartureTimeLocal) - 1 AS INTEGER) AS weekday, CAST(hour(DepartureTimeLocal) AS INTEGER) AS hour,
  count(*) AS flights, avg(ArrivalDelayMinutes) AS avg_delay_minutes
FROM ({HISTORY_SQL}) GROUP BY 1, 2
"""

AIRCRAFT_TYPE_DELAY_SQL = f"""
SELECT f.AircraftCode, count(*) AS flights, avg(f.ArrivalDelayDuration / 60.0) AS avg_delay_minutes
FROM flight_history f JOIN ({HISTORY_SQL}) h USING (doc_id)
WHERE f.AircraftCode IS NOT NULL GROUP BY 1
"""

TOP_DELAYED_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_delay_minutes DESC, DepartureAirport, ArrivalAirport) AS INTEGER) AS rank,
  DepartureAirport, ArrivalAirport, flights, avg_delay_minutes
FROM (SELECT DepartureAirport, ArrivalAirport, count(*) AS flights, avg(ArrivalDelayMinutes) AS avg_delay_minutes
      FROM ({HISTORY_SQL}) GROUP BY 1, 2 HAVING count(*) >= 20)
ORDER BY rank LIMIT 10
"""

DELAY_HISTOGRAM_SQL = f"""
SELECT CAST(floor(ArrivalDelayMinutes / 15) * 15 AS BIGINT) AS bucket_start, count(*) AS flights
FROM ({HISTORY_SQL}) GROUP BY 1
"""


def _comparison_sql() -> str:
    holdout = (
        "SELECT doc_id, DepartureWeather AS d, ArrivalWeather AS a FROM flight_history WHERE "
        + parse_local_sql("DepartureTimeLocal")
        + " >= TIMESTAMP '2024-09-27 00:00:00'"
    )
    parts = []
    for measure, field in (
        ("temp_c", "temp_c"),
        ("humidity", "humidity"),
        ("precip_mm", "precip_mm"),
        ("wind_kph", "wind_kph"),
        ("vis_km", "vis_km"),
        ("gust_kph", "gust_kph"),
        ("condition", "condition_text"),
    ):
        parts.append(
            f"SELECT doc_id, '{measure}' AS measure, CAST(d.{field} AS VARCHAR) AS departure_value, "
            f"CAST(a.{field} AS VARCHAR) AS arrival_value FROM h"
        )
    return f"WITH h AS ({holdout}) " + " UNION ALL ".join(parts)


WEATHER_COMPARISON_SQL = _comparison_sql()

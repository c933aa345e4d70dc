"""Jobs over the airport list, and the backfill request grid built from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.config import BACKFILL_END, BACKFILL_START
from aerolag.operators import airports as ops
from aerolag.operators.flights import holdout_rows
from aerolag.plans.history import HOLDOUT_SQL
from aerolag.plans.reports import AIRPORT_NAMES_SQL, CLEAN_CODE_SQL
from aerolag.sources import airports, flight_history


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_airports(airports(spark, data_dir))


def airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.airport_names(airports(spark, data_dir))


def airport_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.code_conflicts(airports(spark, data_dir))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unknown_codes(flight_history(spark, data_dir), airports(spark, data_dir))


def resolve_airport_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picker name back to code among airports with holdout departures."""
    codes = holdout_rows(flight_history(spark, data_dir)).select(F.col("DepartureAirport").alias("code"))
    return ops.resolve_codes(airports(spark, data_dir), codes)


def request_grid(codes: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every (airport, day) from ``start`` to ``end`` inclusive for each distinct
    code of ``codes`` (column ``code``), with the request's 'YYYY-MM-DDT00:00'
    date text. The days are generated per code row, so no cross join is planned."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return (
        codes.select(F.col("code").alias("airport"))
        .distinct()
        .select("airport", F.explode(days).alias("day"))
        .withColumn("request_date", F.date_format("day", "yyyy-MM-dd'T'00:00"))
    )


def backfill_request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = ops.clean_airports(airports(spark, data_dir)).select(F.col("IATA").alias("code"))
    return request_grid(codes, BACKFILL_START, BACKFILL_END)


# Reference SQL (DuckDB, tables registered as views under their names).

CLEAN_AIRPORTS_SQL = f"SELECT row_no, IATA, Name FROM airports WHERE {CLEAN_CODE_SQL}"

AIRPORT_NAMES_REPORT_SQL = AIRPORT_NAMES_SQL

AIRPORT_CODE_CONFLICTS_SQL = f"""
SELECT IATA, count(*) AS rows, count(DISTINCT Name) AS names,
  arg_min(Name, row_no) AS first_name, arg_max(Name, row_no) AS last_name
FROM airports WHERE {CLEAN_CODE_SQL} GROUP BY IATA HAVING count(*) >= 2
"""

UNKNOWN_AIRPORT_CODES_SQL = f"""
WITH roles AS (
  SELECT DepartureAirport AS code, 1 AS d, 0 AS a FROM flight_history
  UNION ALL SELECT ArrivalAirport AS code, 0 AS d, 1 AS a FROM flight_history)
SELECT code, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals
FROM roles WHERE code IS NOT NULL
  AND code NOT IN (SELECT IATA FROM airports WHERE {CLEAN_CODE_SQL})
GROUP BY code
"""

RESOLVE_AIRPORT_CODE_SQL = f"""
SELECT Name, arg_min(IATA, row_no) AS IATA
FROM airports
WHERE {CLEAN_CODE_SQL} AND Name IS NOT NULL
  AND IATA IN (SELECT DepartureAirport FROM ({HOLDOUT_SQL}))
GROUP BY Name
"""

BACKFILL_REQUEST_GRID_SQL = f"""
SELECT c.IATA AS airport, CAST(d.day AS DATE) AS day, strftime(d.day, '%Y-%m-%dT00:00') AS request_date
FROM (SELECT DISTINCT IATA FROM airports WHERE {CLEAN_CODE_SQL}) c,
  (SELECT unnest(generate_series(DATE '2024-10-25', DATE '2024-11-30', INTERVAL 1 DAY)) AS day) d
"""

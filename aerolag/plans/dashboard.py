"""The dashboard's stored tables: what its pages show, computed once a night, so
that no page reads the whole flight collection."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.operators.flights import history_view
from aerolag.operators.reports import DELAY
from aerolag.plans import modeling, reports
from aerolag.plans.common import derived_path
from aerolag.sources import flight_history


def flights_from_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history flights of every departure airport, for the page that lists
    one airport's; sorted so that reading one airport skips the others."""
    flights = history_view(flight_history(spark, data_dir)).filter(F.col("DepartureAirport").isNotNull())
    columns = "DepartureAirport", "doc_id", "FlightNumber", "ArrivalAirport", "DepartureTimeLocal", F.col(DELAY).alias("delay_minutes")
    return flights.select(*columns).repartitionByRange("DepartureAirport", "DepartureTimeLocal").sortWithinPartitions("DepartureAirport")


TABLES = {
    "compare_predictions": modeling.compare_predictions,
    "describe_history": reports.describe_history,
    "avg_delay_by_arrival_airport": reports.avg_delay_by_arrival_airport,
    "avg_delay_by_departure_airport": reports.avg_delay_by_departure_airport,
    "avg_delay_by_arrival_condition": reports.avg_delay_by_arrival_condition,
    "avg_delay_by_departure_condition": reports.avg_delay_by_departure_condition,
    "weather_delay_points": reports.weather_delay_points,
    "served_departure_airports": reports.served_departure_airports,
    "flights_from_airport": flights_from_airports,
    "route_catalog": reports.route_catalog,
    "route_dates": reports.route_dates,
    "route_times": reports.route_times,
    "first_flight_per_slot": reports.first_flight_per_slot,
    "weather_comparison": reports.weather_comparison,
}


def _releases(spark: SparkSession, data_dir: str) -> str:
    return derived_path(spark, data_dir, "dashboard_releases")


def dashboard_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the dashboard's tables, from the last complete refresh."""
    folder = spark.read.parquet(_releases(spark, data_dir)).orderBy(F.desc("released_at")).first()["folder"]
    return spark.read.parquet(f"{folder}/{name}")


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard's tables and count the rows of each as stored.

    A refresh writes a new folder and is released by one entry in a log when all
    tables are complete, so pages move from the old tables to the new ones
    together, and a refresh that stops halfway changes nothing. All inputs are
    opened before the first table is written, so the tables agree with each
    other while new flights arrive."""
    folder = derived_path(spark, data_dir, f"dashboard/{uuid.uuid4().hex}")
    opened = {name: table(spark, data_dir) for name, table in TABLES.items()}
    for name, table in opened.items():
        table.write.parquet(f"{folder}/{name}")
    release = spark.createDataFrame([(folder,)], "folder string").withColumn("released_at", F.current_timestamp())
    release.write.mode("append").parquet(_releases(spark, data_dir))
    rows = [(name, dashboard_table(spark, data_dir, name).count()) for name in TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")

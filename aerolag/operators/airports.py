"""Operators over the airport list.

The list is a small dimension (one row per listed airport). File order is
carried in ``row_no`` because the lookups depend on it: for a repeated code the
last listed name wins, for a repeated name the first listed code wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.codes import is_clean_code


def clean_airports(airports: DataFrame) -> DataFrame:
    """Rows with a usable code (not null, not 'NA' / 'N/A', not blank), codes
    kept exactly as written; repeated codes all stay."""
    return airports.filter(is_clean_code("IATA")).select("row_no", "IATA", "Name")


def airport_names(airports: DataFrame) -> DataFrame:
    """Code-to-name lookup: one row per clean code, name and row of the last
    listed row (the largest ``row_no``)."""
    return (
        clean_airports(airports)
        .groupBy("IATA")
        .agg(F.max(F.struct("row_no", "Name")).alias("_last"))
        .select("IATA", F.col("_last.Name").alias("Name"), F.col("_last.row_no").alias("row_no"))
    )


def code_conflicts(airports: DataFrame) -> DataFrame:
    """Clean codes listed on two or more rows, with how the lookup resolves them."""
    return (
        clean_airports(airports)
        .groupBy("IATA")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Name").alias("names"),
            F.min(F.struct("row_no", "Name")).alias("_first"),
            F.max(F.struct("row_no", "Name")).alias("_last"),
        )
        .filter(F.col("rows") >= 2)
        .select(
            "IATA",
            "rows",
            "names",
            F.col("_first.Name").alias("first_name"),
            F.col("_last.Name").alias("last_name"),
        )
    )


def resolve_codes(airports: DataFrame, departure_codes: DataFrame) -> DataFrame:
    """Name back to code among clean airports that are departure airports
    (``departure_codes`` has one column, ``code``): for a repeated name the
    code of the first listed row wins."""
    codes = departure_codes.select(F.col("code").alias("IATA")).distinct()
    candidates = clean_airports(airports).join(codes, "IATA", "left_semi")
    return (
        candidates.filter(F.col("Name").isNotNull())
        .groupBy("Name")
        .agg(F.min(F.struct("row_no", "IATA")).alias("_first"))
        .select("Name", F.col("_first.IATA").alias("IATA"))
    )


def unknown_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used by stored flights that no clean airport row carries, with how
    many rows use each as departure and as arrival.

    One pass over the flights: both roles are emitted per row and counted in a
    single partially-aggregated grouping; the small set of known codes is then
    removed with an anti join."""
    roles = flights.select(
        F.inline(
            F.array(
                F.struct(F.col("DepartureAirport").alias("code"), F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("ArrivalAirport").alias("code"), F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        )
    ).filter(F.col("code").isNotNull())
    counts = roles.groupBy("code").agg(
        F.sum("d").cast("long").alias("departures"), F.sum("a").cast("long").alias("arrivals")
    )
    known = clean_airports(airports).select(F.col("IATA").alias("code")).distinct()
    return counts.join(known, "code", "left_anti")

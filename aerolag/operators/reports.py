"""Delay reports over the flat flight view.

All reports are grouped aggregations with map-side partial aggregation, so a
hot key (the hub airport, a common condition) is pre-summed in every task and
only one partial row per key and task crosses the shuffle. Names are attached
after grouping, against the small airport lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.formats import double_text
from aerolag.functions.times import local_date, time_of_day, wall_clock_seconds
from aerolag.operators.distributions import quantiles
from aerolag.operators.flights import METRICS, SIDES, WEATHER_COLUMNS

DELAY = "ArrivalDelayMinutes"

# Columns summarised by the history description, in report order.
DESCRIBED_COLUMNS = (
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
    "DepartureTimeLocal",
    "ArrivalTimeLocal",
)
_TIME_COLUMNS = ("DepartureTimeLocal", "ArrivalTimeLocal")


def _mean_delay_by(flat: DataFrame, key: str, alias: str) -> DataFrame:
    return (
        flat.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(alias))
        .agg(F.count(F.lit(1)).alias("flights"), F.avg(DELAY).alias("avg_delay_minutes"))
    )


def avg_delay_by_airport(history: DataFrame, names: DataFrame, code_col: str) -> DataFrame:
    """Mean delay per airport code (``DepartureAirport`` or ``ArrivalAirport``),
    named after grouping; unknown codes get a null name."""
    grouped = _mean_delay_by(history, code_col, "airport")
    lookup = names.select(F.col("IATA").alias("airport"), F.col("Name").alias("name"))
    return grouped.join(lookup, "airport", "left").select("airport", "name", "flights", "avg_delay_minutes")


def arrival_punctuality(history: DataFrame) -> DataFrame:
    """Actual against scheduled arrival per arrival airport.

    The stored delay label is the scheduled arrival minus the effective
    departure, so departure plus label gives the schedule back. A label of 0, or
    none, or no arrival time means that no arrival is known. A flight is late
    from 15 minutes on; early ones lower the mean."""
    label = F.col("ArrivalDelayDuration")
    since_departure = F.timestamp_diff("SECOND", F.col("DepartureTimeLocal"), F.col("ArrivalTimeLocal"))
    late = F.when(label != 0, (since_departure - label) / 60.0)
    return history.groupBy("ArrivalAirport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(late).alias("arrived"),
        F.count_if(late >= 15).alias("late_flights"),
        F.avg(late).alias("avg_delay_minutes"),
    )


def avg_delay_by_condition(history: DataFrame, side: str) -> DataFrame:
    """Mean delay per exact condition text at one end ('Departure' or 'Arrival')."""
    return _mean_delay_by(history, f"{side}Condition", "condition")


def _described(name: str) -> Column:
    return wall_clock_seconds(name) if name in _TIME_COLUMNS else F.col(name).cast("double")


def describe(history: DataFrame, approx: bool = False) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the delay, the weather
    measures and the two local times (as wall-clock epoch seconds).

    One global aggregation computes all fifteen summaries in a single pass; the
    one-row result is then turned into one row per column. Exact quartiles come
    from counts per value (see :func:`quantiles`); ``approx=True`` uses
    fixed-size quantile sketches in the same pass instead."""
    quarters = (0.25, 0.5, 0.75)

    def summary(name: str) -> Column:
        c = _described(name)
        std = F.lit(None).cast("double") if name in _TIME_COLUMNS else F.stddev_samp(c)
        parts = [F.lit(name).alias("column"), F.count(c).alias("count"), F.avg(c).alias("mean"), std.alias("std"), F.min(c).alias("min"), F.max(c).alias("max")]
        if approx:
            parts.append(F.percentile_approx(c, F.array(*map(F.lit, quarters)), 10000).alias("q"))
        return F.struct(*parts).alias(name)

    one = history.agg(*[summary(name) for name in DESCRIBED_COLUMNS])
    rows = one.select(F.inline(F.array(*[F.col(n) for n in DESCRIBED_COLUMNS])))
    if not approx:
        pairs = F.array(*[F.struct(F.lit(n).alias("name"), _described(n).alias("value")) for n in DESCRIBED_COLUMNS])
        rows = rows.join(quantiles(history.select(F.inline(pairs)), quarters).withColumnRenamed("name", "column"), "column", "left")
    return rows.select(
        "column",
        F.col("count").cast("long").alias("count"),
        "mean",
        "std",
        "min",
        *[F.col("q")[i].cast("double").alias(f"q{int(100 * p)}") for i, p in enumerate(quarters)],
        "max",
    )


def weather_delay_points(history: DataFrame) -> DataFrame:
    """(value, delay) pairs of the six measures at each end, non-null values only."""
    pairs = []
    for side, side_name in SIDES:
        for (field, suffix), metric in zip(WEATHER_COLUMNS, METRICS):
            pairs.append(
                F.struct(
                    F.lit(side_name).alias("side"),
                    F.lit(metric).alias("metric"),
                    F.col(f"{side}{suffix}").cast("double").alias("value"),
                )
            )
    return (
        history.select("doc_id", F.col(DELAY).alias("delay_minutes"), F.inline(F.array(*pairs)))
        .filter(F.col("value").isNotNull())
        .select("doc_id", "side", "metric", "value", "delay_minutes")
    )


def weather_delay_correlation(history: DataFrame) -> DataFrame:
    """Pearson correlation of each measure with the delay, per side: all twelve
    in one global aggregation pass. Null when fewer than two pairs or a
    variance is zero."""
    aggs, names = [], []
    for side, side_name in SIDES:
        for (field, suffix), metric in zip(WEATHER_COLUMNS, METRICS):
            v = F.col(f"{side}{suffix}").cast("double")
            d = F.when(v.isNotNull(), F.col(DELAY))
            name = f"{side_name}_{metric}"
            names.append(name)
            aggs.append(
                F.struct(
                    F.lit(side_name).alias("side"),
                    F.lit(metric).alias("metric"),
                    F.count(v).alias("pairs"),
                    F.corr(v, d).alias("correlation"),
                ).alias(name)
            )
    one = history.agg(*aggs)
    rows = one.select(F.inline(F.array(*[F.col(n) for n in names])))
    corr = F.col("correlation")
    return rows.select(
        "side",
        "metric",
        F.col("pairs").cast("long").alias("pairs"),
        F.when((F.col("pairs") >= 2) & ~F.isnan(corr), corr).alias("correlation"),
    )


def served_departure_airports(flights_split: DataFrame, names: DataFrame) -> DataFrame:
    """Listed airports that are the departure of history or holdout rows, with
    per-split departure counts. ``flights_split`` has DepartureAirport and split."""
    counts = flights_split.groupBy(F.col("DepartureAirport").alias("IATA")).agg(
        F.sum(F.when(F.col("split") == "history", 1).otherwise(0)).cast("long").alias("history_departures"),
        F.sum(F.when(F.col("split") == "holdout", 1).otherwise(0)).cast("long").alias("holdout_departures"),
    )
    lookup = names.select("IATA", "Name")
    return counts.join(lookup, "IATA", "inner").select("IATA", "Name", "history_departures", "holdout_departures")


def route_catalog(holdout: DataFrame, names: DataFrame) -> DataFrame:
    """Holdout routes with names, flight counts and date range."""
    d = local_date("DepartureTimeLocal")
    routes = holdout.groupBy(F.col("DepartureAirport").alias("origin"), F.col("ArrivalAirport").alias("destination")).agg(
        F.count(F.lit(1)).alias("flights"), F.min(d).alias("first_date"), F.max(d).alias("last_date")
    )
    lookup = names.select("IATA", "Name")
    o = lookup.select(F.col("IATA").alias("origin"), F.col("Name").alias("origin_name"))
    t = lookup.select(F.col("IATA").alias("destination"), F.col("Name").alias("destination_name"))
    return (
        routes.join(o, "origin", "left")
        .join(t, "destination", "left")
        .select("origin", "destination", "origin_name", "destination_name", "flights", "first_date", "last_date")
    )


def busiest_departure(history: DataFrame) -> DataFrame:
    """One row, ``airport``: the departure code with most rows, ties to the
    smallest code (a top-1 over the per-airport counts)."""
    return (
        history.filter(F.col("DepartureAirport").isNotNull())
        .groupBy(F.col("DepartureAirport").alias("airport"))
        .count()
        .orderBy(F.col("count").desc(), F.col("airport").asc())
        .limit(1)
        .select("airport")
    )


def flights_from(history: DataFrame, airport: DataFrame) -> DataFrame:
    """History rows leaving the airport(s) of a one-column ``airport`` frame."""
    return history.join(
        F.broadcast(airport.select(F.col("airport").alias("DepartureAirport"))), "DepartureAirport", "left_semi"
    ).select("doc_id", "FlightNumber", "ArrivalAirport", "DepartureTimeLocal", F.col(DELAY).alias("delay_minutes"))


def route_flights(flat: DataFrame, departure: str, arrival: str) -> DataFrame:
    """Flights on one route (codes compared exactly)."""
    return flat.filter((F.col("DepartureAirport") == departure) & (F.col("ArrivalAirport") == arrival))


def flights_at(flat: DataFrame, day, time_text: str) -> DataFrame:
    """Flights with this local departure date and 'HH:mm:ss' time of day."""
    return flat.filter(
        (local_date("DepartureTimeLocal") == F.lit(day)) & (time_of_day("DepartureTimeLocal") == F.lit(time_text))
    )


def preview(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    """The first ``n`` rows in the given order: a top-k (each task keeps only
    its best ``n``), never a full sort."""
    return df.orderBy(*order_by).limit(n)


def route_dates(holdout: DataFrame) -> DataFrame:
    return holdout.select("DepartureAirport", "ArrivalAirport", local_date("DepartureTimeLocal").alias("dep_date")).distinct()


def route_times(holdout: DataFrame) -> DataFrame:
    return holdout.select(
        "DepartureAirport",
        "ArrivalAirport",
        local_date("DepartureTimeLocal").alias("dep_date"),
        time_of_day("DepartureTimeLocal").alias("dep_time"),
    ).distinct()


def first_flight_per_slot(holdout_rows: DataFrame) -> DataFrame:
    """Per (route, date, time of day): the first stored row (earliest
    ``inserted_at``, ties to the smallest ``doc_id``). A min over a struct,
    so the pick is partially aggregated rather than sorted per slot.
    ``holdout_rows`` carries the parsed DepartureTimeLocal and ``inserted_at``."""
    pick = F.min(F.struct("inserted_at", "doc_id", "FlightNumber", "ArrivalDelayDuration")).alias("_p")
    return (
        holdout_rows.groupBy(
            "DepartureAirport",
            "ArrivalAirport",
            local_date("DepartureTimeLocal").alias("dep_date"),
            time_of_day("DepartureTimeLocal").alias("dep_time"),
        )
        .agg(pick)
        .select(
            "DepartureAirport",
            "ArrivalAirport",
            "dep_date",
            "dep_time",
            "_p.doc_id",
            "_p.FlightNumber",
            "_p.ArrivalDelayDuration",
        )
    )


def _as_text(c: Column, kind: str) -> Column:
    if kind == "double":
        return double_text(c)
    if kind == "int":
        return c.cast("string")
    return c


def weather_comparison(holdout_rows: DataFrame) -> DataFrame:
    """Seven labelled measures per flight, departure and arrival side by side,
    as text. ``holdout_rows`` carries the stored weather structs."""
    measures = (
        ("temp_c", "double"),
        ("humidity", "int"),
        ("precip_mm", "double"),
        ("wind_kph", "double"),
        ("vis_km", "double"),
        ("gust_kph", "double"),
        ("condition", "text"),
    )
    items = []
    for name, kind in measures:
        field = "condition_text" if name == "condition" else name
        items.append(
            F.struct(
                F.lit(name).alias("measure"),
                _as_text(F.col(f"DepartureWeather.{field}"), kind).alias("departure_value"),
                _as_text(F.col(f"ArrivalWeather.{field}"), kind).alias("arrival_value"),
            )
        )
    return holdout_rows.select("doc_id", F.inline(F.array(*items)))


def daily_delay_by_airport(flat: DataFrame) -> DataFrame:
    return (
        flat.filter(F.col("DepartureTimeLocal").isNotNull())
        .groupBy("DepartureAirport", local_date("DepartureTimeLocal").alias("dep_date"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(DELAY).alias("avg_delay_minutes"),
            F.max(DELAY).alias("max_delay_minutes"),
            F.sum(F.when(F.col("ArrivalDelayDuration") == 0, 1).otherwise(0)).cast("long").alias("zero_delay_flights"),
        )
    )


def route_delay_summary(history: DataFrame) -> DataFrame:
    """Per route: volume, mean, exact median (linear interpolation), extremes."""
    return history.groupBy("DepartureAirport", "ArrivalAirport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(DELAY).alias("avg_delay_minutes"),
        F.percentile(F.col(DELAY), F.lit(0.5)).alias("median_delay_minutes"),
        F.min(DELAY).alias("min_delay_minutes"),
        F.max(DELAY).alias("max_delay_minutes"),
    )


def condition_pair_delay(history: DataFrame) -> DataFrame:
    return (
        history.filter(F.col("DepartureCondition").isNotNull() & F.col("ArrivalCondition").isNotNull())
        .groupBy("DepartureCondition", "ArrivalCondition")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg(DELAY).alias("avg_delay_minutes"))
    )


def route_condition_delay(history: DataFrame) -> DataFrame:
    """Mean delay of every route under each arrival condition, beside the mean
    of all the route's flights (those without a condition included).

    One grouping by route and condition feeds both: a route's mean comes from
    the sums of its conditions, so flights are read and shuffled once."""
    groups = history.groupBy("DepartureAirport", "ArrivalAirport", "ArrivalCondition").agg(
        F.count(F.lit(1)).alias("flights"), F.count(DELAY).alias("delays"), F.sum(DELAY).alias("total")
    )
    route = Window.partitionBy("DepartureAirport", "ArrivalAirport")
    return groups.select(
        "DepartureAirport",
        "ArrivalAirport",
        "ArrivalCondition",
        "flights",
        (F.col("total") / F.col("delays")).alias("avg_delay_minutes"),
        (F.sum("total").over(route) / F.sum("delays").over(route)).alias("route_avg_delay_minutes"),
    ).filter(F.col("ArrivalCondition").isNotNull())


def hourly_delay_profile(history: DataFrame) -> DataFrame:
    return history.groupBy(
        F.weekday("DepartureTimeLocal").alias("weekday"), F.hour("DepartureTimeLocal").alias("hour")
    ).agg(F.count(F.lit(1)).alias("flights"), F.avg(DELAY).alias("avg_delay_minutes"))


def aircraft_type_delay(history_rows: DataFrame) -> DataFrame:
    """Per exact aircraft code (the empty code is its own group)."""
    return (
        history_rows.filter(F.col("AircraftCode").isNotNull())
        .groupBy("AircraftCode")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg(F.col("ArrivalDelayDuration") / 60.0).alias("avg_delay_minutes"))
    )


def top_delayed_routes(history: DataFrame, min_flights: int = 20, top: int = 10) -> DataFrame:
    """The ``top`` routes by mean delay among routes with at least
    ``min_flights`` rows; ties by codes ascending. The ranking is a top-k over
    the per-route aggregate, so only k rows per task reach the final merge."""
    routes = (
        history.groupBy("DepartureAirport", "ArrivalAirport")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg(DELAY).alias("avg_delay_minutes"))
        .filter(F.col("flights") >= min_flights)
    )
    order = [F.col("avg_delay_minutes").desc(), F.col("DepartureAirport").asc(), F.col("ArrivalAirport").asc()]
    best = routes.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "DepartureAirport",
        "ArrivalAirport",
        "flights",
        "avg_delay_minutes",
    )


def delay_histogram(history: DataFrame, width_minutes: int = 15) -> DataFrame:
    bucket = (F.floor(F.col(DELAY) / width_minutes) * width_minutes).cast("long")
    return history.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("flights"))


def approx_delay_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per departure airport: exact count and sketch-based p50, p90, p99.
    The sketch has a fixed size per group, so a hub airport costs no more
    memory than a small one."""
    q = F.percentile_approx(F.col(DELAY), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (
        history.filter(F.col("DepartureAirport").isNotNull())
        .groupBy("DepartureAirport")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
        .select(
            "DepartureAirport",
            "flights",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_flights_per_day(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per local departure date and a HyperLogLog count of distinct
    (flight number, route); capped at the row count."""
    key = F.struct("FlightNumber", "DepartureAirport", "ArrivalAirport")
    return (
        flat.filter(F.col("DepartureTimeLocal").isNotNull())
        .groupBy(local_date("DepartureTimeLocal").alias("dep_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, rsd).alias("_d"))
        .select("dep_date", "rows", F.least(F.col("_d"), F.col("rows")).alias("distinct_flights"))
    )

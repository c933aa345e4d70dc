"""Landed flight-status and weather responses: flattening, validation and
feed-health reports.

Each body is parsed once into a VARIANT (``try_parse_json``), and every leaf
is read with a declared type. The rule "only the latest counting fetch of a
page counts" is a ``max_by`` aggregation per page, computed before anything
is exploded: the partial aggregate keeps one candidate per page in every task,
so re-landed copies and refetches collapse before the shuffle, and a page
fetched a million times costs no more in the shuffle than one fetched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.config import SOURCE_TAG
from aerolag.functions.json import as_array, is_object, leaf, node, parse_body
from aerolag.functions.times import parse_local, parse_reading_time, parse_utc, seconds_between
from aerolag.schemas import FLIGHT_LIST_PATH, WEATHER_HOURS_PATH
from aerolag.sources.tables import spread

FLIGHT_PAGE_KEY = ("airport", "request_date", "page")
WEATHER_DAY_KEY = ("airport", "request_date")


def _parsed(payloads: DataFrame) -> DataFrame:
    """Adds ``body`` (VARIANT, null for null/empty/invalid JSON) and ``counts``
    (status 200 with a valid JSON body)."""
    body = parse_body("payload")
    return spread(payloads).withColumn("body", body).withColumn(
        "counts", (F.col("http_status") == 200) & F.col("body").isNotNull()
    )


def flight_list(body: Column) -> Column:
    """The flight items of a body: the array as is, one object as a one-item
    array, anything else null."""
    fl = node(body, FLIGHT_LIST_PATH)
    return F.when(as_array(fl).isNotNull(), as_array(fl)).when(is_object(fl), F.array(fl))


def weather_hours(body: Column) -> Column:
    """The hourly readings of the first forecast day, null when absent."""
    return as_array(node(body, WEATHER_HOURS_PATH))


def _latest_fetch(rows: DataFrame, key: tuple[str, ...], index_col: str) -> DataFrame:
    """Keep stored rows of the latest fetch per ``key`` (ties to the larger
    payload_id), drop the per-payload marker rows (null ``index_col``) and
    re-landed copies of the same (payload_id, index).

    The winning fetch per key is a partially aggregated max over compact
    columns; the rows are then kept with a semi join (a hot key is split by
    adaptive skew-join handling) and copies removed by a partially aggregated
    de-duplication, so no key's rows are ever gathered into one task."""
    winners = (
        rows.groupBy(*key)
        .agg(F.max(F.struct("fetched_at", "payload_id")).alias("_w"))
        .select(*key, F.col("_w.fetched_at").alias("fetched_at"), F.col("_w.payload_id").alias("payload_id"))
    )
    kept = rows.filter(F.col(index_col).isNotNull()).join(winners, [*key, "fetched_at", "payload_id"], "left_semi")
    return kept.dropDuplicates(["payload_id", index_col])


def _explode_counting(payloads: DataFrame, key: tuple[str, ...], elements, index_col: str, value_col: str) -> DataFrame:
    """Explode each payload's elements (``elements(body)``: an array or null)
    into (``index_col``, ``value_col``) rows of counting payloads only, with
    one marker row (null index) for a counting payload without elements.

    The body is parsed once, in the projection below the generator: the
    "counts" flag is produced by the generator itself, so the filter on it
    cannot be pushed beneath the parse and evaluate it a second time."""
    parsed = spread(payloads).select(
        "payload_id", *key, "fetched_at", "http_status", parse_body("payload").alias("body")
    )
    body = F.col("body")
    items = elements(body)
    counts = (F.col("http_status") == 200) & body.isNotNull()
    per_item = F.transform(
        items, lambda x, i: F.struct(i.alias(index_col), x.alias(value_col), counts.alias("_counts"))
    )
    marker = F.array(
        F.struct(
            F.lit(None).cast("int").alias(index_col),
            F.lit(None).cast("variant").alias(value_col),
            counts.alias("_counts"),
        )
    )
    entries = F.when(F.coalesce(F.size(items), F.lit(0)) > 0, per_item).otherwise(marker)
    return (
        parsed.select("payload_id", *key, "fetched_at", F.inline(entries))
        .filter(F.col("_counts"))
        .drop("_counts")
    )


def exploded_flight_items(payloads: DataFrame) -> DataFrame:
    """Every counting payload exploded to its flight items (``item_index``,
    ``item``), plus one marker row with a null ``item_index`` for a counting
    payload without items. Narrow: no shuffle."""
    return _explode_counting(payloads, FLIGHT_PAGE_KEY, flight_list, "item_index", "item")


def latest_fetch_rows(rows: DataFrame, key: tuple[str, ...] = FLIGHT_PAGE_KEY, index_col: str = "item_index") -> DataFrame:
    """Rows of the latest counting fetch per ``key`` (see :func:`_latest_fetch`)."""
    return _latest_fetch(rows, key, index_col)


def latest_elements(payloads: DataFrame, key: tuple[str, ...], elements) -> DataFrame:
    """One row per ``key`` value: ``payload_id``, ``fetched_at`` and
    ``elements`` (the array ``elements(body)``) of the latest counting fetch,
    ties to the larger payload_id. Keys without a counting fetch give no row.

    Non-counting fetches are masked inside the aggregate (a null ordering is
    never the maximum) rather than filtered before it, which keeps the body
    parse at one evaluation per row."""
    parsed = spread(payloads).select(
        *key, "payload_id", "fetched_at", "http_status", parse_body("payload").alias("body")
    )
    counts = (F.col("http_status") == 200) & F.col("body").isNotNull()
    candidate = F.struct("payload_id", "fetched_at", elements(F.col("body")).alias("elements"))
    winner = F.max_by(candidate, F.when(counts, F.struct("fetched_at", "payload_id")))
    return (
        parsed.groupBy(*key)
        .agg(winner.alias("_w"))
        .filter(F.col("_w").isNotNull())
        .select(*key, "_w.payload_id", "_w.fetched_at", "_w.elements")
    )


def flight_items(payloads: DataFrame, latest_only: bool = True) -> DataFrame:
    """One row per flight item of each counting payload: payload keys,
    ``item_index`` (0-based) and ``item`` (VARIANT).

    With ``latest_only`` only the latest fetch of each (airport, request_date,
    page) contributes. A counting payload without items still decides which
    fetch is latest, so a refetch that lost its flights supersedes the old one."""
    if latest_only:
        latest = latest_elements(payloads, FLIGHT_PAGE_KEY, flight_list)
        return latest.select(
            "payload_id", *FLIGHT_PAGE_KEY, "fetched_at", F.posexplode("elements").alias("item_index", "item")
        )
    exploded = exploded_flight_items(payloads)
    return exploded.filter(F.col("item_index").isNotNull()).dropDuplicates(["payload_id", "item_index"])


def _text(item: Column, path: str) -> Column:
    return leaf(item, path, "string")


def flight_records(items: DataFrame, keep: tuple[str, ...] = (), formula: str = "reference") -> DataFrame:
    """Typed flight records from flight items.

    Each of the four times is the actual time when given, else the scheduled
    one. With ``formula='reference'`` delays, in seconds, follow the project's
    definitions: departure = scheduled - actual local departure (negative when
    late); arrival = scheduled local arrival - effective local departure, i.e.
    two different local clocks, roughly block time plus the zone offset (it is
    the stored label, not a lateness). ``formula='actual'`` gives lateness
    instead: actual - scheduled at each end, in that end's own clock. Either
    way a delay is 0 when its own actual local time is absent, and null when a
    needed time is missing or unparsable."""
    if formula not in ("reference", "actual"):
        raise ValueError("formula must be 'reference' or 'actual'")
    it = F.col("item")
    dep_sched_l = _text(it, "$.Departure.ScheduledTimeLocal.DateTime")
    dep_act_l = _text(it, "$.Departure.ActualTimeLocal.DateTime")
    arr_sched_l = _text(it, "$.Arrival.ScheduledTimeLocal.DateTime")
    arr_act_l = _text(it, "$.Arrival.ActualTimeLocal.DateTime")
    dep_utc = F.coalesce(
        _text(it, "$.Departure.ActualTimeUTC.DateTime"), _text(it, "$.Departure.ScheduledTimeUTC.DateTime")
    )
    arr_utc = F.coalesce(
        _text(it, "$.Arrival.ActualTimeUTC.DateTime"), _text(it, "$.Arrival.ScheduledTimeUTC.DateTime")
    )
    staged = items.select(
        "payload_id",
        F.col("item_index").cast("int").alias("item_index"),
        *keep,
        _text(it, "$.MarketingCarrier.FlightNumber").alias("FlightNumber"),
        _text(it, "$.Departure.AirportCode").alias("DepartureAirport"),
        _text(it, "$.Arrival.AirportCode").alias("ArrivalAirport"),
        _text(it, "$.Equipment.AircraftCode").alias("AircraftCode"),
        dep_sched_l.alias("_dep_sched"),
        dep_act_l.alias("_dep_act"),
        arr_sched_l.alias("_arr_sched"),
        arr_act_l.alias("_arr_act"),
        dep_utc.alias("_dep_utc"),
        arr_utc.alias("_arr_utc"),
    )
    dep_eff = parse_local(F.coalesce(F.col("_dep_act"), F.col("_dep_sched")))
    arr_eff = parse_local(F.coalesce(F.col("_arr_act"), F.col("_arr_sched")))
    if formula == "reference":
        dep_seconds = seconds_between(parse_local("_dep_act"), parse_local("_dep_sched"))
        arr_seconds = seconds_between(dep_eff, parse_local("_arr_sched"))
    else:
        dep_seconds = seconds_between(parse_local("_dep_sched"), parse_local("_dep_act"))
        arr_seconds = seconds_between(parse_local("_arr_sched"), parse_local("_arr_act"))
    dep_delay = F.when(F.col("_dep_act").isNull(), F.lit(0.0)).otherwise(dep_seconds.cast("double"))
    arr_delay = F.when(F.col("_arr_act").isNull(), F.lit(0.0)).otherwise(arr_seconds.cast("double"))
    return staged.select(
        "payload_id",
        "item_index",
        *keep,
        "FlightNumber",
        "DepartureAirport",
        dep_eff.alias("DepartureTimeLocal"),
        parse_utc("_dep_utc").alias("DepartureTimeUTC"),
        dep_delay.alias("DepartureDelayDuration"),
        "ArrivalAirport",
        arr_eff.alias("ArrivalTimeLocal"),
        parse_utc("_arr_utc").alias("ArrivalTimeUTC"),
        arr_delay.alias("ArrivalDelayDuration"),
        "AircraftCode",
        F.lit(SOURCE_TAG).alias("source"),
    )


def not_arrived(items: DataFrame) -> DataFrame:
    """Flight items without an actual arrival that are not cancelled either; a
    missing status does not cancel a flight."""
    arrival, status = (_text(F.col("item"), p) for p in ("$.Arrival.ActualTimeLocal.DateTime", "$.FlightStatus.Code"))
    return items.filter(arrival.isNull() & ~status.eqNullSafe("CNL"))


def flatten_flight_payloads(payloads: DataFrame, keep: tuple[str, ...] = (), formula: str = "reference") -> DataFrame:
    """Landed flight-status responses to one typed record per flight item of
    the latest counting fetch of each page. ``keep`` carries extra payload
    columns (e.g. ``fetched_at``) through; ``formula`` selects the delay
    definition (see :func:`flight_records`)."""
    return flight_records(flight_items(payloads), keep, formula)


def exploded_weather_readings(payloads: DataFrame) -> DataFrame:
    """Typed hourly readings of every counting weather payload, plus one
    marker row (null ``hour_index``) for a counting payload without hours.
    Narrow: no shuffle."""
    return typed_readings(_explode_counting(payloads, WEATHER_DAY_KEY, weather_hours, "hour_index", "hour"))


def typed_readings(exploded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of exploded hours (``hour_index``, ``hour``); ``keep``
    carries further columns through."""
    h = F.col("hour")
    return exploded.select(
        "airport",
        parse_reading_time(leaf(h, "$.time", "string")).alias("time"),
        leaf(h, "$.temp_c", "double").alias("temp_c"),
        leaf(h, "$.humidity", "int").alias("humidity"),
        leaf(h, "$.precip_mm", "double").alias("precip_mm"),
        leaf(h, "$.wind_kph", "double").alias("wind_kph"),
        F.coalesce(leaf(h, "$.condition.text", "string"), F.lit("N/A")).alias("condition_text"),
        leaf(h, "$.condition.code", "int").alias("condition_code"),
        leaf(h, "$.vis_km", "double").alias("vis_km"),
        leaf(h, "$.gust_kph", "double").alias("gust_kph"),
        "payload_id",
        F.col("hour_index").cast("int").alias("hour_index"),
        "request_date",
        "fetched_at",
        *keep,
    )


def weather_readings(payloads: DataFrame, latest_only: bool = True) -> DataFrame:
    """One row per hourly reading of the used weather response of each
    (airport, request_date): the latest counting fetch, ties to the larger
    payload_id. Condition text is kept exactly; a missing condition gives
    'N/A' and a null code. ``hour_index`` is the reading's list position."""
    if latest_only:
        latest = latest_elements(payloads, WEATHER_DAY_KEY, weather_hours)
        exploded = latest.select(
            "payload_id", *WEATHER_DAY_KEY, "fetched_at", F.posexplode("elements").alias("hour_index", "hour")
        )
        return typed_readings(exploded)
    exploded = exploded_weather_readings(payloads)
    return exploded.filter(F.col("hour_index").isNotNull()).dropDuplicates(["payload_id", "hour_index"])


WEATHER_READING_COLUMNS = (
    "airport",
    "time",
    "temp_c",
    "humidity",
    "precip_mm",
    "wind_kph",
    "condition_text",
    "condition_code",
    "vis_km",
    "gust_kph",
    "payload_id",
)


def flatten_weather_payloads(payloads: DataFrame) -> DataFrame:
    return weather_readings(payloads).select(*WEATHER_READING_COLUMNS)


def _is_empty_body(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def payload_rejections(payloads: DataFrame) -> DataFrame:
    """Flight payloads that yield no usable flight, one row per distinct
    payload_id: 'http_error', 'empty_body', 'bad_json' or 'no_flights', the
    first that applies. Fetches superseded by a later one are not rejections.
    Copies are removed after the bodies are reduced to their reasons."""
    parsed = _parsed(payloads)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(_is_empty_body(F.col("payload")), F.lit("empty_body"))
        .when(F.col("body").isNull(), F.lit("bad_json"))
        .when(flight_list(F.col("body")).isNull(), F.lit("no_flights"))
    )
    return (
        parsed.select("payload_id", F.lit(None).cast("int").alias("item_index"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["payload_id"])
    )


def item_rejections(items: DataFrame) -> DataFrame:
    """Items of counting payloads missing an airport code or a scheduled local
    time at either end (or with an unparsable one): reason 'bad_item'."""
    it = F.col("item")
    bad = (
        _text(it, "$.Departure.AirportCode").isNull()
        | _text(it, "$.Arrival.AirportCode").isNull()
        | parse_local(_text(it, "$.Departure.ScheduledTimeLocal.DateTime")).isNull()
        | parse_local(_text(it, "$.Arrival.ScheduledTimeLocal.DateTime")).isNull()
    )
    return items.filter(bad).select(
        "payload_id", F.col("item_index").cast("int").alias("item_index"), F.lit("bad_item").alias("reason")
    )


def quarantine_flight_payloads(payloads: DataFrame) -> DataFrame:
    return payload_rejections(payloads).unionByName(item_rejections(flight_items(payloads)))


def fetch_states(payloads: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """What became of each request (``key``): ``good``, whether any response
    counts, ``attempts``, the distinct payloads landed for it, and
    ``last_status``, the HTTP status of the latest (ties to the larger id).

    Bodies are reduced to one flag before anything is shuffled."""
    tries = _parsed(payloads).select(*key, "payload_id", "fetched_at", "http_status", F.coalesce("counts", F.lit(False)).alias("good"))
    return (
        tries.distinct()
        .groupBy(*key, "payload_id")
        .agg(F.max("good").alias("good"), F.max(F.struct("fetched_at", "payload_id", "http_status")).alias("last"))
        .groupBy(*key)
        .agg(F.max("good").alias("good"), F.count(F.lit(1)).alias("attempts"), F.max("last").alias("last"))
        .select(*key, "good", "attempts", F.col("last.http_status").alias("last_status"))
    )


def refetch_changes(payloads: DataFrame) -> DataFrame:
    """Per airport-day with two or more counting weather responses: how many
    hourly readings changed, came or went between the first and the latest.

    Readings pair by time; null times are left out, and the first listed of an
    hour counts. A response is folded into one set of distinct readings, which
    tasks build in part, so copies of a response add nothing to the shuffle."""
    values = F.struct("temp_c", "humidity", "precip_mm", "wind_kph", "condition_text", "condition_code", "vis_km", "gust_kph")
    reading = F.when(F.col("time").isNotNull(), F.struct("time", "hour_index", values.alias("weather")))
    fetches = (
        exploded_weather_readings(payloads)
        .groupBy(*WEATHER_DAY_KEY, "fetched_at", "payload_id")
        .agg(F.sort_array(F.collect_set(reading)).alias("listed"))
    )
    # Sorted by time and place, an hour's first listed reading follows another time.
    once = F.filter("listed", lambda r, i: ~F.get("listed", i - 1)["time"].eqNullSafe(r["time"]))
    order = F.struct("fetched_at", "payload_id")
    ends = (
        fetches.withColumn("hours", once)
        .groupBy(*WEATHER_DAY_KEY)
        .agg(F.count(F.lit(1)).alias("fetches"), F.min_by("hours", order).alias("old"), F.max_by("hours", order).alias("new"))
        .filter("fetches > 1")
    )

    def times(hours: str) -> Column:
        return F.transform(hours, lambda r: r["time"])

    changed = F.filter("new", lambda n: F.exists("old", lambda o: (o["time"] == n["time"]) & ~o["weather"].eqNullSafe(n["weather"])))
    return ends.select(
        *WEATHER_DAY_KEY,
        "fetches",
        F.size(changed).cast("long").alias("changed_hours"),
        F.size(F.array_except(times("new"), times("old"))).cast("long").alias("added_hours"),
        F.size(F.array_except(times("old"), times("new"))).cast("long").alias("dropped_hours"),
    )


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def feed_health(payloads: DataFrame, feed: str) -> DataFrame:
    """Daily counts of one landing feed ('flight' or 'weather'): payloads,
    HTTP errors, bad bodies, empty bodies, usable payloads and items (flights
    or hours) delivered by usable payloads, refetches included. Bodies are
    reduced to an item count before copies are removed."""
    items = flight_list(F.col("body")) if feed == "flight" else weather_hours(F.col("body"))
    parsed = (
        _parsed(payloads)
        .select("payload_id", "request_date", "http_status", F.col("body").isNotNull().alias("valid"), F.size(items).alias("n"))
        .dropDuplicates(["payload_id"])
    )
    n = F.greatest(F.coalesce("n", F.lit(0)), F.lit(0))
    http_error = F.col("http_status") != 200
    bad_body = ~http_error & ~F.col("valid")
    empty = ~http_error & ~bad_body & (n == 0)
    usable = ~http_error & ~bad_body & ~empty
    return parsed.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("payloads"),
        _count_if(http_error).alias("http_error"),
        _count_if(bad_body).alias("bad_body"),
        _count_if(empty).alias("empty"),
        _count_if(usable).alias("usable"),
        F.sum(F.when(usable, n).otherwise(0)).cast("long").alias("items"),
    ).select(F.lit(feed).alias("feed"), "*")

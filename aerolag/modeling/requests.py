"""Scoring requests: building them from stored flights, and validating raw
request bodies against the service's 22-field request type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.json import json_text, leaf, node, parse_body
from aerolag.modeling.features import CALENDAR_NUMERICS, NUMERIC_FEATURES
from aerolag.operators.flights import calendar_columns
from aerolag.schemas import REQUEST_FLOAT_FIELDS, REQUEST_INT_FIELDS, REQUEST_STRING_FIELDS
from aerolag.sources.tables import spread

REQUEST_COLUMNS = (
    "DepartureAirport",
    "ArrivalAirport",
    "DepartureCondition",
    "ArrivalCondition",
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
    "DepartureHour",
    "DepartureDayOfWeek",
    "DepartureMonth",
    "ArrivalHour",
    "ArrivalDayOfWeek",
    "ArrivalMonth",
)

# JSON number text, and strings holding a decimal number or an integer.
_NUMBER_TEXT = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"
_DECIMAL_STRING = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_STRING = r"^\s*[+-]?\d+\s*$"


def build_requests(holdout_flat: DataFrame) -> DataFrame:
    """The request the dashboard sends for each holdout flight: airports,
    conditions, six weather values per side and calendar parts, with the day of
    week counted from Monday = 1 as the service receives it."""
    cal = dict(zip(CALENDAR_NUMERICS, calendar_columns(weekday_base=1)))
    return holdout_flat.select(
        "doc_id",
        *[
            cal[c].cast("int").alias(c) if c in cal else F.col(c).alias(c)
            for c in REQUEST_COLUMNS
        ],
    )


def _j(name: str) -> str:
    return f"_{name}__json"


def _s(name: str) -> str:
    return f"_{name}__text"


def _field_checks() -> tuple[list[Column], list[Column]]:
    """(error name or null per field, typed value per field), over the staged
    per-field columns: the field's canonical JSON text and its text value."""
    errors, values = [], []
    for name in REQUEST_STRING_FIELDS:
        ok = F.col(_j(name)).startswith('"')
        errors.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)))
        values.append(F.when(ok, F.col(_s(name))).alias(name))
    for name in REQUEST_FLOAT_FIELDS:
        t, s = F.col(_j(name)), F.col(_s(name))
        ok = t.rlike(_NUMBER_TEXT) | (t.startswith('"') & s.rlike(_DECIMAL_STRING))
        errors.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)))
        values.append(F.when(ok, F.trim(s).try_cast("double")).alias(name))
    for name in REQUEST_INT_FIELDS:
        t, s = F.col(_j(name)), F.col(_s(name))
        d = s.try_cast("double")
        whole_number = t.rlike(_NUMBER_TEXT) & (d == F.floor(d))
        whole_text = t.startswith('"') & s.rlike(_INTEGER_STRING)
        # The text decides, not the size of the number: there are no range checks.
        typed = F.when(whole_number, d.try_cast("long")).when(whole_text, F.trim(s).try_cast("long"))
        errors.append(F.when(~F.coalesce(whole_number | whole_text, F.lit(False)), F.lit(name)))
        values.append(typed.alias(name))
    return errors, values


REQUEST_FIELDS = REQUEST_STRING_FIELDS + REQUEST_FLOAT_FIELDS + REQUEST_INT_FIELDS


def validate_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per request: ``valid``, ``errors`` (failing field names, ascending;
    ['body'] when the body is not a JSON object), the 22 typed fields and any
    ``keep`` columns of the request (e.g. the raw body for a quarantine table,
    carried along instead of joined back).

    Strings must be JSON strings; floats JSON numbers or strings holding a
    decimal number; integers JSON integers, numbers with zero fraction or
    strings holding an integer. Absent and null fields fail. No range checks;
    extra fields are ignored.

    The body is parsed once; each field is then looked up once and its JSON
    text and text value are staged as columns, so the checks are small
    expressions over plain columns."""
    carried = [c for c in keep if c != "request_id"]
    parsed = spread(requests).select(
        "request_id",
        *carried,
        parse_body("body").alias("_v"),
        F.col("body").rlike(r"^\s*\{").alias("_brace"),
    )
    nodes = parsed.select(
        "request_id",
        *carried,
        (F.col("_v").isNotNull() & F.coalesce(F.col("_brace"), F.lit(False))).alias("_object"),
        *[node(F.col("_v"), f"$.{n}").alias(f"_{n}__node") for n in REQUEST_FIELDS],
    )
    staged = nodes.select(
        "request_id",
        *carried,
        "_object",
        *[json_text(F.col(f"_{n}__node")).alias(_j(n)) for n in REQUEST_FIELDS],
        *[leaf(F.col(f"_{n}__node"), "$", "string").alias(_s(n)) for n in REQUEST_FIELDS],
    )
    errors, values = _field_checks()
    field_errors = F.array_sort(F.filter(F.array(*errors), lambda e: e.isNotNull()))
    all_errors = F.when(F.col("_object"), field_errors).otherwise(F.array(F.lit("body")))
    return staged.select(
        "request_id",
        (F.size(all_errors) == 0).alias("valid"),
        all_errors.alias("errors"),
        *values,
        *carried,
    )


def request_features(valid: DataFrame) -> DataFrame:
    """Typed valid requests as model rows: numerics as DOUBLE, and the day of
    week shifted from the service's Monday = 1 to the models' Monday = 0."""
    cols = []
    for c in valid.columns:
        col = F.col(c)
        if c.endswith("DayOfWeek"):
            col = col - 1
        if c in NUMERIC_FEATURES:
            col = col.cast("double")
        cols.append(col.alias(c))
    return valid.select(*cols)

"""Numeric and text formatting of delays and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_non_negative(x) -> Column:
    """Floor at 0; null stays null (``greatest`` would turn null into 0)."""
    x = _col(x)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def round_minutes(seconds) -> Column:
    """Seconds to minutes, rounded to 2 places with halves to even."""
    return F.bround(_col(seconds) / 60.0, 2)


def format_hhmm(seconds) -> Column:
    """Whole seconds as 'HH:MM': floored hours and the non-negative remainder in
    minutes, so 5400 -> '01:30', -90 -> '-1:58', 360300 -> '100:05'."""
    s = F.floor(_col(seconds))
    hours = F.floor(s / 3600)
    minutes = F.floor(F.pmod(s, F.lit(3600)) / 60)
    return F.when(s.isNotNull(), F.format_string("%02d:%02d", hours, minutes))


def verdict(predicted, actual) -> Column:
    """'over', 'under' or 'exact', comparing unrounded seconds; null on null."""
    p, a = _col(predicted), _col(actual)
    return (
        F.when(p > a, F.lit("over"))
        .when(p < a, F.lit("under"))
        .when(p == a, F.lit("exact"))
    )


def double_text(x) -> Column:
    """A DOUBLE as its shortest round-trip decimal text with at least one
    decimal digit (10.0, 21.6); null stays null."""
    return _col(x).cast("double").cast("string")

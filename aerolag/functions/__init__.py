"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from aerolag.functions.times import (
    parse_local,
    parse_utc,
    local_date,
    time_of_day,
    seconds_between,
    hour_of,
    weekday_of,
    month_of,
    wall_clock_seconds,
    utc_date,
)
from aerolag.functions.codes import is_blank, is_clean_code
from aerolag.functions.formats import (
    format_hhmm,
    round_minutes,
    verdict,
    clamp_non_negative,
    double_text,
)

__all__ = [
    "parse_local",
    "parse_utc",
    "local_date",
    "time_of_day",
    "seconds_between",
    "hour_of",
    "weekday_of",
    "month_of",
    "wall_clock_seconds",
    "utc_date",
    "is_blank",
    "is_clean_code",
    "format_hhmm",
    "round_minutes",
    "verdict",
    "clamp_non_negative",
    "double_text",
]

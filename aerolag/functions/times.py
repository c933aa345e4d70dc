"""Time parsing and calendar parts.

Local times are zone-less wall-clock times of an airport and stay
TIMESTAMP_NTZ throughout, so nothing is ever shifted through the session time
zone. UTC strings end in ``Z`` and become TIMESTAMP values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DDTHH:MM', optionally ':SS': the layout of stored and landed local times.
LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?$"
# The same with a trailing 'Z': the layout of UTC times.
UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?Z$"
# 'YYYY-MM-DD HH:MM', optionally ':SS': the layout of hourly weather times.
READING_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local(s) -> Column:
    """Local 'YYYY-MM-DDTHH:MM[:SS]' text to TIMESTAMP_NTZ; anything else (or an
    impossible date such as Feb 30) gives null instead of failing the job."""
    s = _col(s)
    return F.when(s.rlike(LOCAL_PATTERN), s.try_cast("timestamp_ntz"))


def parse_reading_time(s) -> Column:
    """Weather 'YYYY-MM-DD HH:MM' text to TIMESTAMP_NTZ, null when unparsable."""
    s = _col(s)
    return F.when(s.rlike(READING_PATTERN), s.try_cast("timestamp_ntz"))


def parse_utc(s) -> Column:
    """UTC 'YYYY-MM-DDTHH:MM[:SS]Z' text to TIMESTAMP, null when unparsable.

    The zone is read from the text, so the result does not depend on the
    session time zone."""
    s = _col(s)
    return F.when(
        s.rlike(UTC_PATTERN),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm[:ss]X")),
    )


def seconds_between(start, end) -> Column:
    """Signed wall-clock difference ``end - start`` in whole seconds."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def wall_clock_seconds(t) -> Column:
    """Seconds since 1970-01-01 00:00 of the same wall clock, as DOUBLE."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return seconds_between(epoch, _col(t)).cast("double")


def local_date(t) -> Column:
    return F.to_date(_col(t))


def time_of_day(t) -> Column:
    """'HH:mm:ss', 24-hour and zero-padded."""
    return F.date_format(_col(t), "HH:mm:ss")


def hour_of(t) -> Column:
    return F.hour(_col(t))


def weekday_of(t, base: int = 0) -> Column:
    """Day of week with Monday = ``base`` (0 for training, 1 for requests)."""
    return F.weekday(_col(t)) + F.lit(base)


def month_of(t) -> Column:
    return F.month(_col(t))


def utc_date(ts) -> Column:
    """Calendar date in UTC of a TIMESTAMP, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))

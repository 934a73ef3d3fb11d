"""Column expressions for parsing and bucketing times.

The bucketing helpers work on microseconds since the epoch, so a day or an
hour is always the UTC one whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access-log times: unpadded month, day, hour, minute and second are accepted.
LOG_TIME_FORMAT = "yyyy-M-d H:m:s"
BILL_DATE_FORMAT = "yyyy-MM-dd"
BIRTH_DATE_FORMAT = "yyyyMMdd"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_log_time(col: Column | str) -> Column:
    """Access-log time as a timestamp, NULL when it is not a real time."""
    return F.try_to_timestamp(_c(col), F.lit(LOG_TIME_FORMAT))


def parse_date(col: Column | str, fmt: str) -> Column:
    """Text in ``fmt`` as a date; NULL when empty or not a real date."""
    return F.try_to_date(_c(col), fmt)


def utc_day(col: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(col: Column | str) -> Column:
    """The start of the UTC hour that contains a timestamp."""
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(diff / _MICROS_PER_SECOND).cast("bigint")

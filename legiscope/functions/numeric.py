"""Column expressions that read numbers from text and hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional '-', digits, optional '.' followed by digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A decimal number whose value is integral ('3', '3.0', '-12.000').
INTEGRAL_PATTERN = r"^-?[0-9]+(\.0+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal(col: Column | str) -> Column:
    """True when the text is a plain decimal number."""
    return F.coalesce(_c(col).rlike(DECIMAL_PATTERN), F.lit(False))


def integral_value(col: Column | str) -> Column:
    """BIGINT value of an integral decimal text; NULL for anything else."""
    c = _c(col)
    whole = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(c.rlike(INTEGRAL_PATTERN), whole.try_cast("bigint"))


def all_decimal(cells: Column | str) -> Column:
    """True when every element of a string array is a plain decimal number."""
    return F.forall(_c(cells), lambda x: F.coalesce(x.rlike(DECIMAL_PATTERN), F.lit(False)))


def array_sum(cells: Column | str) -> Column:
    """Sum of a string array read as doubles, left to right; 0 when empty."""
    return F.aggregate(_c(cells), F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def md5_percent(col: Column | str) -> Column:
    """First 8 hex digits of MD5 of the value's text, as an integer, modulo 100.

    Depends only on the value, so a split built on it is stable under any
    partitioning or re-run.
    """
    digest = F.md5(_c(col).cast("string"))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))

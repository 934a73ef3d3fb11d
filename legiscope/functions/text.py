"""Column expressions for cleaning raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class \s: space, tab, line feed, vertical tab, form feed and CR.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove white space (including CR and tabs) from both ends."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def remove_quotes(col: Column | str) -> Column:
    """Remove every double quote."""
    return F.replace(F.col(col) if isinstance(col, str) else col, F.lit('"'), F.lit(""))


def blank_to_null(col: Column | str) -> Column:
    """An empty string becomes NULL; any other text is kept exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def split_field(col: Column | str, sep: str, index: int) -> Column:
    """Field ``index`` (0-based) of a literal split, NULL when there are fewer fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.split(c, _regex_quote(sep), -1), index)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)

"""Column expressions over member names, sponsor texts and request parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The title written after a member's name in bill proposer texts ("member").
MEMBER_TITLE = "의원"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sponsor_name(col: Column | str) -> Column:
    """Text before the first member title, untrimmed.

    NULL when the title is missing, stands first, or the text is NULL.
    """
    c = _c(col)
    return F.when(F.instr(c, MEMBER_TITLE) > 1, F.substring_index(c, MEMBER_TITLE, 1))


def pair_source(col: Column | str) -> Column:
    """Left half of ``src/dst``: the text before the first '/'."""
    return F.substring_index(_c(col), "/", 1)


def pair_target(col: Column | str) -> Column:
    """Right half of ``src/dst``: everything after the first '/'."""
    c = _c(col)
    return F.substr(c, F.instr(c, "/") + 1)


def is_pair(col: Column | str) -> Column:
    """True when the text holds '/' with non-empty text on both sides."""
    c = _c(col)
    slash = F.instr(c, "/")
    return (slash > 1) & (slash < F.length(c))


def percent_encode(col: Column | str) -> Column:
    """Percent-encode every UTF-8 byte except A-Z, a-z, 0-9, '-', '.', '_', '~'.

    ``url_encode`` is form encoding: it writes a space as '+', leaves '*' as
    is and encodes '~'; those three are put right afterwards.  A literal '+'
    in the input is already '%2B' at that point.
    """
    encoded = F.url_encode(_c(col))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))

"""Parsing release years: plain decimal text to a number, then to an integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import STRIP_CLASS

# Optional sign, ASCII digits with at most one decimal point, at least one digit.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# The same number with any outer whitespace around it, captured in group 1.
_PADDED_DECIMAL = rf"^{STRIP_CLASS}*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)){STRIP_CLASS}*$"


def parse_plain_decimal(c: Column | str) -> Column:
    """The number written by the text after a whitespace strip, or NULL.

    Exponents, letters, ``NaN`` and ``inf`` give NULL, unlike a bare cast. One
    regular-expression extraction does both the strip and the check.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.regexp_extract(c, _PADDED_DECIMAL, 1), F.lit("")).try_cast("double")


def truncate_to_int(c: Column | str) -> Column:
    """Truncate a double toward zero into an int; NULL stays NULL (and out-of-range gives NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("int")

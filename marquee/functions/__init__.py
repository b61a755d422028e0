"""Column-level helpers built only from Spark's own functions."""

from marquee.functions.text import (
    NULL_TOKENS,
    is_missing,
    null_if_missing,
    split_items,
    strip_whitespace,
    trim_spaces,
)
from marquee.functions.numeric import parse_plain_decimal, truncate_to_int
from marquee.functions.labels import percent_label, share_percent, share_tenths, thousands_label

__all__ = [
    "NULL_TOKENS",
    "is_missing",
    "null_if_missing",
    "split_items",
    "strip_whitespace",
    "trim_spaces",
    "parse_plain_decimal",
    "truncate_to_int",
    "percent_label",
    "share_percent",
    "share_tenths",
    "thousands_label",
]

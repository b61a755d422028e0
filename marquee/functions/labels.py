"""Report numbers: exact half-up shares and the text labels shown to readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_tenths(n: Column, total: Column) -> Column:
    """100 * n / total in tenths of a percent, rounded half-up in exact integer arithmetic.

    Doubles would round 6.25 either way depending on representation error; the
    integer form floor((2000 n + total) / (2 total)) is exact.
    """
    num = F.lit(2000) * n + total
    den = F.lit(2) * total
    return F.when(total > 0, ((num - F.pmod(num, den)) / den).cast("long"))


def share_percent(n: Column, total: Column) -> Column:
    """The half-up share as a double with one decimal, such as 12.5."""
    return share_tenths(n, total) / F.lit(10.0)


def percent_label(tenths: Column) -> Column:
    """Text such as ``12.5%`` or ``0.4%`` from a share in tenths of a percent."""
    whole = ((tenths - F.pmod(tenths, F.lit(10))) / F.lit(10)).cast("long")
    return F.concat(whole.cast("string"), F.lit("."), F.pmod(tenths, F.lit(10)).cast("string"), F.lit("%"))


def thousands_label(n: Column) -> Column:
    """Decimal text with a comma between each group of three digits, such as ``4,210``."""
    return F.format_number(n, 0)

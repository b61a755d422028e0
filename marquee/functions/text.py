"""Text rules shared by every job: missing-value tokens, trimming and list splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the export's readers treat as missing, compared exactly
# (case-sensitive, untrimmed): the empty string and the usual spreadsheet tokens.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters removed by a full strip: every Unicode White_Space code point
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-U+001F.
STRIP_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# Unicode White_Space alone, without U+001C-U+001F.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the value is NULL or exactly one of ``tokens``; never NULL itself."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or NULL when it is missing by :func:`is_missing`."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def strip_whitespace(c: Column | str, char_class: str = STRIP_CLASS) -> Column:
    """Remove leading and trailing characters of ``char_class`` (Unicode whitespace by default)."""
    pattern = f"^{char_class}+|{char_class}+$"
    return F.regexp_replace(_col(c), pattern, "")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def split_items(c: Column | str, sep: str = ",") -> Column:
    """Split on every literal ``sep``; empty items are kept, so k separators give k+1 items."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(_col(c), escaped, -1)


def split_stripped(c: Column | str) -> Column:
    """The non-empty items of a comma-separated list, without outer whitespace."""
    joined = F.regexp_replace(strip_whitespace(c), f"{STRIP_CLASS}*+(?:,{STRIP_CLASS}*+)++", ",")
    return F.array_remove(F.split(joined, ","), "")

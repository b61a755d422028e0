"""Record-level cleaning of export records.

Two cleaning styles exist side by side because the two catalog tables were
always loaded differently:

* the *full* style (:func:`shows_clean`) maps null tokens to NULL, requires an
  id and a title, and keeps only release years after 1900;
* the *light* style (:func:`clean_light`) drops nothing, trims titles of spaces
  and fills rating and director with ``'Unknown'``.

All functions are narrow transformations (no shuffle), so they fuse into the
scan's whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import parse_plain_decimal, truncate_to_int
from marquee.functions.text import NULL_TOKENS, is_missing, null_if_missing, trim_spaces
from marquee.sources.tables import EXPORT_FIELDS

# Fill values of the full catalog.
NOT_RATED = "Not Rated"
UNKNOWN_GENRE = "Unknown"
# Fill value of the light catalog for rating and director.
UNKNOWN = "Unknown"
# Release years must be strictly greater than this.
MIN_YEAR_EXCLUSIVE = 1900

SHOW_COLUMNS = (
    "rec_no",
    "show_id",
    "type",
    "title",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)


def normalize_null_tokens(
    df: DataFrame, cols: tuple[str, ...] = EXPORT_FIELDS, tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Replace exact null tokens in ``cols`` with real NULLs; other values are untouched."""
    return df.withColumns({c: null_if_missing(c, tokens) for c in cols})


def year_keep(release_year: Column) -> Column:
    """True when the text parses as a plain decimal number above 1900; never NULL."""
    value = parse_plain_decimal(release_year)
    return F.coalesce(value > MIN_YEAR_EXCLUSIVE, F.lit(False))


def show_kept(df: DataFrame) -> Column:
    """The full-style filter: id and title present, release year parsable and after 1900."""
    return ~is_missing(df["show_id"]) & ~is_missing(df["title"]) & year_keep(df["release_year"])


# Names of the columns that clean_show_columns gives, in its order.
SHOW_COLUMNS = ("rec_no", "show_id", "type", "title", "release_year", "rating", "duration", "listed_in", "description")


def clean_show_columns(df: DataFrame) -> list[Column]:
    """Projection of a kept record into the cleaned show columns (no filtering)."""
    return [
        F.col("rec_no"),
        null_if_missing("show_id").alias("show_id"),
        null_if_missing("type").alias("type"),
        null_if_missing("title").alias("title"),
        truncate_to_int(parse_plain_decimal(null_if_missing("release_year"))).alias("release_year"),
        F.coalesce(null_if_missing("rating"), F.lit(NOT_RATED)).alias("rating"),
        null_if_missing("duration").alias("duration"),
        F.coalesce(null_if_missing("listed_in"), F.lit(UNKNOWN_GENRE)).alias("listed_in"),
        null_if_missing("description").alias("description"),
    ]


def shows_clean(titles: DataFrame) -> DataFrame:
    """Clean show records: one row per kept export record, repeats included.

    Keeps records with an id and a title whose release year is a plain decimal
    number above 1900; the year becomes an int truncated toward zero, a missing
    rating becomes ``'Not Rated'`` and missing genres ``'Unknown'``.
    """
    return titles.filter(show_kept(titles)).select(*clean_show_columns(titles))


def shows_rejects(titles: DataFrame) -> DataFrame:
    """The records :func:`shows_clean` drops, each with the first reason that applies."""
    year = parse_plain_decimal(null_if_missing("release_year"))
    reason = (
        F.when(is_missing("show_id"), "missing_show_id")
        .when(is_missing("title"), "missing_title")
        .when(year.isNull(), "bad_year")
        .when(year <= MIN_YEAR_EXCLUSIVE, "year_not_after_1900")
    )
    return (
        titles.select("rec_no", "show_id", "release_year", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def release_year_coercion(titles: DataFrame) -> DataFrame:
    """Per distinct raw release-year text: its count, parsed number, integer and keep flag."""
    counts = titles.groupBy("release_year").agg(F.count(F.lit(1)).alias("n_rows"))
    value = parse_plain_decimal("release_year")
    return counts.select(
        "release_year",
        "n_rows",
        value.alias("year_value"),
        truncate_to_int(value).alias("year_int"),
        F.coalesce(value > MIN_YEAR_EXCLUSIVE, F.lit(False)).alias("kept"),
    )


def fill_unknown(c: str) -> Column:
    """The value, or ``'Unknown'`` when it is NULL or empty."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(UNKNOWN)).otherwise(F.col(c))


def clean_light(titles: DataFrame) -> DataFrame:
    """Light cleaning of every record: no row dropped and no null-token mapping."""
    return titles.select(
        "rec_no",
        "show_id",
        "type",
        trim_spaces("title").alias("title"),
        "release_year",
        fill_unknown("rating").alias("rating"),
        fill_unknown("director").alias("director"),
    )

"""Joining shows with their directors and reducing to one catalog row per title.

The catalog keeps, per ``show_id``, the first clean show record (lowest
``rec_no``) and the first-listed director over all records of that id (lowest
``(rec_no, pos)``). Because both choices are minima, :func:`first_director_catalog`
computes them in a single ``groupBy(show_id)`` with partial aggregation, so the
plan has one shuffle and a hot id is pre-aggregated on the map side. The
explicit left join (:func:`shows_with_directors`) is only needed when every
credit row is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import is_missing, null_if_missing, strip_whitespace
from marquee.operators.cleaning import SHOW_COLUMNS, clean_show_columns, show_kept
from marquee.sources.tables import CATALOG_COLUMNS

# Director name given to titles without a usable first credit.
UNKNOWN_DIRECTOR = "Unknown Director"


def director_or_unknown(name: Column) -> Column:
    """The credited name, or ``'Unknown Director'`` when it is NULL, empty or a null token."""
    return F.when(~is_missing(name), name).otherwise(F.lit(UNKNOWN_DIRECTOR))


def shows_with_directors(shows: DataFrame, credits: DataFrame) -> DataFrame:
    """Left join of clean show rows with the director bridge on exact ``show_id``.

    A show id with n show rows and m credits gives n x m rows; show rows without
    a credit give one row with ``'Unknown Director'`` and a NULL content type.
    The show's own title is kept (the bridge's title is dropped before joining).
    Adaptive execution splits a skewed id's partition at run time.
    """
    right = credits.filter(F.col("show_id").isNotNull()).select(
        "show_id", F.col("director_name").alias("credit_name"), "content_type", F.lit(True).alias("_matched")
    )
    joined = shows.join(right, "show_id", "left")
    return joined.select(
        "rec_no",
        "show_id",
        "type",
        "title",
        "release_year",
        "rating",
        "duration",
        "listed_in",
        "description",
        director_or_unknown(F.col("credit_name")).alias("director_name"),
        F.when(F.col("_matched"), F.col("content_type")).alias("content_type"),
    )


def first_director_catalog(titles: DataFrame, keep_rec_no: bool = False) -> DataFrame:
    """One catalog row per show_id: first clean show record and first-listed director.

    Per id the show record with the lowest rec_no among those that
    :func:`~marquee.operators.cleaning.shows_clean` keeps, and the director item
    with the lowest (rec_no, list position) over *all* records of that exact id.
    That item is always the first of the earliest record listing directors, so
    it is taken as the text before the first comma and no list is exploded.
    Ids without a clean record are absent.
    """
    # One aggregate per column, so that Spark drops those which a report doesn't use
    # and leaves their text out of the scan.
    shown = F.when(show_kept(titles), F.col("rec_no"))
    credited = F.when(~is_missing("director"), F.col("rec_no"))
    first_listed = strip_whitespace(F.substring_index("director", ",", 1))
    cleaned = dict(zip(SHOW_COLUMNS, clean_show_columns(titles), strict=True))
    per_id = (
        titles.filter(F.col("show_id").isNotNull())
        .groupBy("show_id")
        .agg(
            F.min(shown).alias("rec_no"),
            *[F.min_by(cleaned[c], shown).alias(c) for c in CATALOG_COLUMNS[1:8]],
            F.min_by(first_listed, credited).alias("credit_name"),
            F.min_by(null_if_missing("type"), credited).alias("content_type"),
        )
    )
    columns = ["show_id", *CATALOG_COLUMNS[1:8], director_or_unknown(F.col("credit_name")).alias("director_name"), "content_type"]
    return per_id.filter(F.col("rec_no").isNotNull()).select(*columns, *(["rec_no"] if keep_rec_no else []))


def first_show_records(titles: DataFrame, *fields: str) -> DataFrame:
    """Per show_id of the catalog, ``fields`` as exported by the record that its row came from.

    That is the id's first clean show record, so there is one row per catalog row.
    """
    first = F.min_by(F.struct(*fields), "rec_no").alias("record")
    return titles.filter(show_kept(titles)).groupBy("show_id").agg(first).select("show_id", "record.*")

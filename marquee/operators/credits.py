"""The title-director bridge: splitting comma-separated director lists.

Every export record with a director list yields one item per comma-separated
entry, stripped of outer whitespace, with its 0-based list position. The
position and the record number travel with each item, so that the
first-listed director of a title can be chosen exactly later on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import is_missing, null_if_missing, split_items, strip_whitespace


def director_items(titles: DataFrame) -> DataFrame:
    """One row per director list item: rec_no, pos, show_id (as given), director_name.

    Records whose director is NULL or a null token give nothing; empty items
    are kept as ``''``. ``title`` and ``type`` come along with null tokens
    mapped to NULL, for building credits.
    """
    exploded = titles.filter(~is_missing("director")).select(
        "rec_no",
        "show_id",
        null_if_missing("title").alias("title"),
        null_if_missing("type").alias("content_type"),
        F.posexplode(split_items("director")).alias("pos", "item"),
    )
    return exploded.select(
        "rec_no",
        "pos",
        "show_id",
        strip_whitespace("item").alias("director_name"),
        "title",
        "content_type",
    )


def director_items_exploded(titles: DataFrame) -> DataFrame:
    """Exploded director items before de-duplication: rec_no, pos, show_id, director_name."""
    return director_items(titles).select("rec_no", "pos", "show_id", "director_name")


def director_credits(titles: DataFrame) -> DataFrame:
    """Distinct credits (show_id, title, director_name, content_type) from every raw record.

    No cleaning filter applies: records that the show cleaning drops still give
    credits. Missing show ids, titles and types are NULL; equal rows are one.
    """
    return (
        director_items(titles)
        .select(
            null_if_missing("show_id").alias("show_id"),
            "title",
            "director_name",
            "content_type",
        )
        .distinct()
    )

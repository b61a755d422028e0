"""Names that may be one person spelt in two ways."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import is_missing, null_if_missing, split_stripped
from marquee.session import checkpoint_root, share_code
from marquee.sources.tables import read_titles


def plain_form(name: str) -> str:
    """Lower-case letters and digits of the decomposed name, without accents, spaces and punctuation."""
    decomposed = unicodedata.normalize("NFD", name).lower()
    return "".join(c for c in decomposed if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def _with_plain_forms(names: DataFrame) -> DataFrame:
    """Add the column plain. Spark has no function for Unicode decomposition."""
    share_code(names.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("plain", pa.array([plain_form(n) for n in batch.column("name").to_pylist()], pa.string()))

    return names.mapInArrow(add, "name string, n_titles bigint, plain string")


def near_forms(forms: DataFrame) -> DataFrame:
    """Pairs of texts of which one becomes the other by inserting, deleting or replacing one character.

    Texts that differ in one character are equal without it, at the same place. A text that
    is one character longer is equal to the other without it. So every pair meets at
    a text with one character left out, and only such pairs meet.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length("plain")), lambda i: F.concat(F.substring("plain", F.lit(1), i - 1), F.substr("plain", i + 1)))
    rests = forms.select("plain", F.posexplode(shorter).alias("place", "rest"))
    other = rests.toDF("other", "place", "rest")
    replaced = rests.join(other, ["place", "rest"]).filter("plain < other").select("plain", "other")
    longer = rests.select(F.col("plain").alias("other"), F.col("rest").alias("plain")).distinct()
    return replaced.union(longer.join(forms, "plain").select("plain", "other"))


def name_variants(titles: DataFrame) -> DataFrame:
    """Pairs of director and actor names whose plain forms are equal or one edit apart.

    Each name comes with the number of distinct titles whose records list it. Names
    without letters and digits have no variants.
    """
    listed = [F.when(~is_missing(c), split_stripped(c)) for c in ("director", "cast")]
    people = titles.select(null_if_missing("show_id").alias("show_id"), F.explode(F.flatten(F.array_compact(F.array(*listed)))).alias("name"))
    counts = people.distinct().groupBy("name").agg(F.count("show_id").alias("n_titles"))
    checkpoint_root(titles.sparkSession)
    names = _with_plain_forms(counts).filter("plain != ''").checkpoint()
    forms = names.select("plain").distinct()
    same = forms.select("plain", F.col("plain").alias("other"), F.lit(0).alias("edits"))
    pairs = same.union(near_forms(forms).select("plain", "other", F.lit(1).alias("edits")))
    other = names.toDF("other_name", "other_titles", "other")
    found = pairs.join(names, "plain").join(other, "other").filter("edits = 1 or name < other_name")
    first = F.col("name") < F.col("other_name")
    one, two = F.struct("name", "n_titles"), F.struct(F.col("other_name").alias("name"), F.col("other_titles").alias("n_titles"))
    ordered = found.select("edits", F.when(first, one).otherwise(two).alias("a"), F.when(first, two).otherwise(one).alias("b"))
    return ordered.select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "edits", F.col("a.n_titles").alias("n_titles_a"), F.col("b.n_titles").alias("n_titles_b")
    )


def run_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names in the export that may be one person."""
    return name_variants(read_titles(spark, tables_dir))

"""A word index of the catalog, for finding titles by words in their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import sql_text as S
from marquee.functions.text import null_if_missing
from marquee.operators.catalog import first_show_records
from marquee.sources.catalog_store import replace_table
from marquee.sources.tables import read_titles

SEARCHED = ("title", "description", "director", "cast")
#: Letters, marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def search_index(titles: DataFrame) -> DataFrame:
    """Per word and catalog title that has it: its uses and its weight.

    The weight is the word's share of the title's words times the logarithm of its
    rarity among titles. Missing texts have no words.
    """
    found = [F.coalesce(F.regexp_extract_all(null_if_missing(c), F.lit(WORD), 0), F.array().cast("array<string>")) for c in SEARCHED]
    words = F.sort_array(F.transform(F.concat(*found), F.lower))
    records = first_show_records(titles, *SEARCHED).select("show_id", words.alias("words"))
    # A title's words are all in its row. In order, each word's uses end where the next word begins.
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    ranges = records.filter(F.size("words") > 0).withColumn("starts", starts)
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("words")))
    uses = ranges.select("show_id", F.size("words").alias("n_words"), "words", F.explode(F.arrays_zip("starts", ends.alias("ends"))).alias("range")).select(
        F.get("words", F.col("range.starts")).alias("word"), "show_id", "n_words", (F.col("range.ends") - F.col("range.starts")).cast("long").alias("n_uses")
    )
    total = records.agg(F.count("*").alias("total"))
    rarity = uses.groupBy("word").agg(F.count("*").alias("n")).join(F.broadcast(total)).select("word", F.log(F.col("total") / F.col("n")).alias("rarity"))
    return uses.join(rarity, "word").select("word", "show_id", "n_uses", (F.col("n_uses") / F.col("n_words") * F.col("rarity")).alias("weight"))


def run_catalog_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the index table, in which a word's rows lie together, and read it back."""
    return replace_table(search_index(read_titles(spark, tables_dir)), "catalog_words", lookup="word")


CATALOG_SEARCH_INDEX_SQL = f"""
WITH first AS (
  SELECT * FROM titles WHERE {S.kept_show()} QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY rec_no) = 1
),
words AS (
  SELECT show_id, lower(unnest(regexp_extract_all(concat_ws(' ', {', '.join(S.nullif_missing(f'"{c}"') for c in SEARCHED)}), '{WORD}'))) AS word FROM first
),
uses AS (SELECT word, show_id, count(*) AS n_uses FROM words GROUP BY ALL)
SELECT word, show_id, n_uses,
       n_uses / sum(n_uses) OVER (PARTITION BY show_id) * ln((SELECT count(*) FROM first) / count(*) OVER (PARTITION BY word)) AS weight
FROM uses
"""

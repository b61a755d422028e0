"""Suggesting a genre for titles that have none.

What is learnt is a list of rules, one per word: titles whose description has the
word are most often of this genre. The rule with the highest share decides for a title.
Shares are drawn towards the genre's share among all titles, the more so the
rarer the word, so a few chance matches don't make a strong rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import is_missing, null_if_missing, split_stripped
from marquee.operators.catalog import first_show_records
from marquee.operators.cleaning import UNKNOWN_GENRE
from marquee.plans.search import WORD
from marquee.session import checkpoint_root
from marquee.sources.tables import read_titles

#: Titles that a word's own share must outweigh.
PRIOR_TITLES = 10
#: Words in fewer titles make no rule.
LEAST_TITLES = 5
#: One title in this many is kept from learning, to test the rules.
TEST_SHARE = 10


def genre_suggestions(titles: DataFrame) -> DataFrame:
    """A genre and its estimated probability for test titles and for titles without genres.

    Titles with genres whose id has a CRC-32 divisible by TEST_SHARE are test titles,
    and nothing is learnt from them. Both columns are NULL if nothing can be learnt.
    """
    records = first_show_records(titles, "description", "listed_in")
    genres = F.when(~is_missing("listed_in"), F.array_remove(F.array_distinct(split_stripped("listed_in")), UNKNOWN_GENRE))
    words = F.array_distinct(F.regexp_extract_all(F.lower(null_if_missing("description")), F.lit(WORD), 0))
    known = records.select("show_id", F.coalesce(genres, F.array().cast("array<string>")).alias("genres"), words.alias("words"))
    checkpoint_root(titles.sparkSession)
    drawn = F.crc32(F.col("show_id").cast("binary")) % TEST_SHARE == 0
    known = known.withColumn("is_test", drawn & (F.size("genres") > 0)).checkpoint()
    learnt_from = known.filter((F.size("genres") > 0) & ~F.col("is_test"))

    total = learnt_from.agg(F.count("*").alias("total"))
    overall = learnt_from.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count("*").alias("n")).join(F.broadcast(total))
    overall = overall.select("genre", (F.col("n") / F.col("total")).alias("share"))
    usual = overall.agg(F.max(F.struct("share", "genre")).alias("usual"))

    uses = learnt_from.select(F.explode("words").alias("word"), "genres")
    often = uses.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_TITLES)
    together = uses.select("word", F.explode("genres").alias("genre")).groupBy("word", "genre").agg(F.count("*").alias("both"))
    share = (F.col("both") + PRIOR_TITLES * F.col("share")) / (F.col("n") + PRIOR_TITLES)
    rules = together.join(often, "word").join(overall, "genre").groupBy("word").agg(F.max(F.struct(share.alias("share"), "genre")).alias("rule"))

    wanted = known.filter(F.col("is_test") | (F.size("genres") == 0))
    decided = wanted.select("show_id", F.explode("words").alias("word")).join(rules, "word").groupBy("show_id").agg(F.max("rule").alias("rule"))
    best = F.greatest("rule", "usual")
    return wanted.join(decided, "show_id", "left").join(F.broadcast(usual)).select(
        "show_id", "is_test", best["genre"].alias("genre"), best["share"].alias("score")
    )


def run_genre_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres for the catalog titles that have none, and for the test titles."""
    return genre_suggestions(read_titles(spark, tables_dir))

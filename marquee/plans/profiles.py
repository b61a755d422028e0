"""Profiles of the raw export: counts, repeats, field quality and list-valued fields.

These read the export records as delivered, before any cleaning, so they
show what the loads will have to deal with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import sql_text as S
from marquee.functions.text import is_missing
from marquee.operators.audit import column_null_profile
from marquee.operators.rankings import frequency_order, split_distinct_items, top_k
from marquee.sources.tables import EXPORT_FIELDS, read_titles

TOP_K = 10


def raw_profile(titles: DataFrame) -> DataFrame:
    """One row: all records, records typed exactly ``'Movie'`` and exactly ``'TV Show'``."""
    return titles.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("type") == "Movie").alias("n_movies"),
        F.count_if(F.col("type") == "TV Show").alias("n_tv_shows"),
    )


def run_raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the raw export before cleaning."""
    return raw_profile(read_titles(spark, tables_dir))


RAW_PROFILE_SQL = (
    "SELECT count(*) AS n_rows, CAST(count_if(type = 'Movie') AS BIGINT) AS n_movies, "
    "CAST(count_if(type = 'TV Show') AS BIGINT) AS n_tv_shows FROM titles"
)


def raw_type_counts(titles: DataFrame) -> DataFrame:
    """Records per type value exactly as exported; NULL and ``''`` are their own groups."""
    return titles.groupBy("type").agg(F.count(F.lit(1)).alias("n_rows"))


def run_raw_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per exported type value."""
    return raw_type_counts(read_titles(spark, tables_dir))


RAW_TYPE_COUNTS_SQL = "SELECT type, count(*) AS n_rows FROM titles GROUP BY type"


def avg_title_length(titles: DataFrame) -> DataFrame:
    """Records with a title and their mean title length in code points (unrounded, untrimmed)."""
    return titles.agg(F.count("title").alias("n_titles"), F.avg(F.length("title")).alias("avg_chars"))


def run_avg_title_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean length of the raw titles."""
    return avg_title_length(read_titles(spark, tables_dir))


AVG_TITLE_LENGTH_SQL = "SELECT count(title) AS n_titles, avg(length(title)) AS avg_chars FROM titles"


def _listed_ranking(titles: DataFrame, list_col: str, item_col: str, k: int) -> DataFrame:
    present = titles.filter(~is_missing("show_id") & ~is_missing(list_col))
    pairs = split_distinct_items(present, "show_id", list_col, item_col)
    counts = pairs.groupBy(item_col).agg(F.count(F.lit(1)).alias("n_titles"))
    return top_k(counts, k, frequency_order("n_titles", item_col)).select("rank", item_col, "n_titles")


def top_countries(titles: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k producing countries listed by most distinct title ids."""
    return _listed_ranking(titles, "country", "country", k)


def run_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries listed by the most distinct titles."""
    return top_countries(read_titles(spark, tables_dir))


def top_cast_members(titles: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k actors listed by most distinct title ids."""
    return _listed_ranking(titles, "cast", "actor", k)


def run_top_cast_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten actors appearing in the most distinct titles."""
    return top_cast_members(read_titles(spark, tables_dir))


def _listed_sql(list_col: str, item: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY n_titles DESC, {item}) AS INTEGER) AS rank, {item}, n_titles
FROM (
  SELECT {item}, count(*) AS n_titles FROM (
    SELECT DISTINCT show_id, {S.strip('x')} AS {item}
    FROM (SELECT show_id, unnest(string_split("{list_col}", ',')) AS x FROM titles
          WHERE {S.present('show_id')} AND {S.present(f'"{list_col}"')})
  ) WHERE {item} <> '' GROUP BY {item}
) ORDER BY n_titles DESC, {item} LIMIT 10"""


TOP_COUNTRIES_SQL = _listed_sql("country", "country")
TOP_CAST_MEMBERS_SQL = _listed_sql("cast", "actor")


def duplicate_show_ids(titles: DataFrame) -> DataFrame:
    """Ids with two or more records: record count, distinct versions, first and last rec_no.

    Versions are counted by first grouping on (id, all twelve fields), which
    pre-aggregates exact copies map-side before the per-id totals.
    """
    versions = (
        titles.filter(F.col("show_id").isNotNull())
        .groupBy(*EXPORT_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"), F.min("rec_no").alias("lo"), F.max("rec_no").alias("hi"))
    )
    per_id = versions.groupBy("show_id").agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("lo").alias("first_rec_no"),
        F.max("hi").alias("last_rec_no"),
    )
    return per_id.filter(F.col("n_records") >= 2)


def run_duplicate_show_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show ids occurring in more than one export record."""
    return duplicate_show_ids(read_titles(spark, tables_dir))


_FIELDS_SQL = ", ".join(f'"{c}"' for c in EXPORT_FIELDS)

DUPLICATE_SHOW_IDS_SQL = f"""
SELECT show_id, CAST(sum(n) AS BIGINT) AS n_records, count(*) AS n_versions,
       min(lo) AS first_rec_no, max(hi) AS last_rec_no
FROM (SELECT {_FIELDS_SQL}, count(*) AS n, min(rec_no) AS lo, max(rec_no) AS hi
      FROM titles WHERE show_id IS NOT NULL GROUP BY ALL)
GROUP BY show_id HAVING sum(n) >= 2
"""


def titles_dedup_exact(titles: DataFrame) -> DataFrame:
    """One record per distinct twelve-field combination: the one with the lowest rec_no."""
    first = titles.groupBy(*EXPORT_FIELDS).agg(
        F.min(F.struct("rec_no", "export_file", "modified_at")).alias("first")
    )
    return first.select("first.rec_no", "first.export_file", "first.modified_at", *EXPORT_FIELDS)


def run_titles_dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with exact repeats removed, keeping the first in file order."""
    return titles_dedup_exact(read_titles(spark, tables_dir))


TITLES_DEDUP_EXACT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY show_id, type, title, director, "cast", country, date_added,
                               release_year, rating, duration, listed_in, description ORDER BY rec_no) AS rn
  FROM titles
) WHERE rn = 1
"""


def run_column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export field: NULLs, missing values, padded values and distinct values."""
    return column_null_profile(read_titles(spark, tables_dir), EXPORT_FIELDS)


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count("{c}") AS n_null,
  CAST(count_if({S.missing(f'"{c}"')}) AS BIGINT) AS n_missing,
  CAST(count_if("{c}" IS NOT NULL AND {S.strip_white_space(f'"{c}"')} <> "{c}") AS BIGINT) AS n_padded,
  count(DISTINCT "{c}") AS n_distinct FROM titles"""
    for c in EXPORT_FIELDS
)


def export_profile_by_file(titles: DataFrame) -> DataFrame:
    """Per export file: records, Movie and TV Show records, distinct ids, modification-time span."""
    return titles.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("type") == "Movie").alias("n_movies"),
        F.count_if(F.col("type") == "TV Show").alias("n_tv_shows"),
        F.count_distinct("show_id").alias("n_ids"),
        F.min("modified_at").alias("min_modified_at"),
        F.max("modified_at").alias("max_modified_at"),
    )


def run_export_profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts, ids and modification-time span per export file."""
    return export_profile_by_file(read_titles(spark, tables_dir))


EXPORT_PROFILE_BY_FILE_SQL = """
SELECT export_file, count(*) AS n_rows, CAST(count_if(type = 'Movie') AS BIGINT) AS n_movies,
       CAST(count_if(type = 'TV Show') AS BIGINT) AS n_tv_shows, count(DISTINCT show_id) AS n_ids,
       min(modified_at) AS min_modified_at, max(modified_at) AS max_modified_at
FROM titles GROUP BY export_file
"""

"""The weekly full load: export records -> clean shows + director bridge -> catalog.

The catalog keeps one row per title id: its first clean show record and its
first-listed director. It is audited against the ``catalog`` rules of
``load_rules`` and published all-or-nothing. Each stage is also available on
its own, for inspection and for the reports built on top of it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import sql_text as S
from marquee.operators.audit import read_rules
from marquee.operators.catalog import first_director_catalog, shows_with_directors
from marquee.operators.cleaning import (
    normalize_null_tokens,
    release_year_coercion,
    shows_clean,
    shows_rejects,
)
from marquee.operators.credits import director_credits, director_items_exploded
from marquee.sources.catalog_store import DEFAULT_NAMESPACE, PublishResult, publish_checked, replace_table, write_version
from marquee.sources.tables import EXPORT_FIELDS, read_table, read_titles

log = logging.getLogger(__name__)


def run_null_token_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export record with its null tokens turned into real NULLs."""
    titles = read_titles(spark, tables_dir)
    return normalize_null_tokens(titles.select("rec_no", *EXPORT_FIELDS))


NULL_TOKEN_NORMALIZE_SQL = (
    "SELECT rec_no, " + ", ".join(S.nullif_missing(f'"{c}"') + f' AS "{c}"' for c in EXPORT_FIELDS) + " FROM titles"
)


def run_release_year_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw release-year text with its parsed value, integer and keep flag."""
    return release_year_coercion(read_titles(spark, tables_dir))


RELEASE_YEAR_COERCION_SQL = f"""
SELECT release_year, count(*) AS n_rows, {S.year_value('release_year')} AS year_value,
       {S.year_int('release_year')} AS year_int,
       coalesce({S.year_value('release_year')} > 1900, false) AS kept
FROM titles GROUP BY release_year
"""


def run_shows_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean show records (id and title required, year after 1900, fills applied)."""
    return shows_clean(read_titles(spark, tables_dir))


SHOWS_CLEAN_SQL = f"SELECT {S.clean_show_select()} FROM titles WHERE {S.kept_show()}"


def run_shows_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the records that the cleaning drops, each with its first failing reason, and return them."""
    return replace_table(shows_rejects(read_titles(spark, tables_dir)), "rejected_shows")


SHOWS_REJECTS_SQL = f"""
SELECT rec_no, show_id, release_year, reason FROM (
  SELECT rec_no, show_id, release_year,
    CASE WHEN {S.missing('show_id')} THEN 'missing_show_id'
         WHEN {S.missing('title')} THEN 'missing_title'
         WHEN {S.year_value(S.nullif_missing('release_year'))} IS NULL THEN 'bad_year'
         WHEN {S.year_value('release_year')} <= 1900 THEN 'year_not_after_1900' END AS reason
  FROM titles
) WHERE reason IS NOT NULL
"""


def run_director_items_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw director list item with its position, before de-duplication."""
    return director_items_exploded(read_titles(spark, tables_dir))


DIRECTOR_ITEMS_EXPLODED_SQL = f"""
WITH {S.director_items_cte()}
SELECT rec_no, CAST(pos AS INTEGER) AS pos, show_id, director_name FROM items
"""


def run_director_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct title-director bridge from every raw record."""
    return director_credits(read_titles(spark, tables_dir))


DIRECTOR_CREDITS_SQL = f"""
WITH {S.director_items_cte()}
SELECT DISTINCT {S.nullif_missing('show_id')} AS show_id, title, director_name, content_type FROM items
"""


def build_shows_with_directors(titles: DataFrame) -> DataFrame:
    """Every credit of every clean show record (left join on show_id)."""
    return shows_with_directors(shows_clean(titles), director_credits(titles))


def run_shows_with_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean show rows left-joined with the director bridge."""
    return build_shows_with_directors(read_titles(spark, tables_dir))


SHOWS_WITH_DIRECTORS_SQL = f"""
WITH {S.director_items_cte()},
credits AS (SELECT DISTINCT {S.nullif_missing('show_id')} AS show_id, title, director_name, content_type FROM items),
shows AS (SELECT {S.clean_show_select()} FROM titles WHERE {S.kept_show()})
SELECT s.rec_no, s.show_id, s.type, s.title, s.release_year, s.rating, s.duration, s.listed_in, s.description,
       CASE WHEN c.show_id IS NULL OR {S.missing('c.director_name')} THEN 'Unknown Director'
            ELSE c.director_name END AS director_name,
       CASE WHEN c.show_id IS NULL THEN NULL ELSE c.content_type END AS content_type
FROM shows s LEFT JOIN credits c ON s.show_id = c.show_id
"""


def build_catalog(titles: DataFrame) -> DataFrame:
    """The catalog rows the full load builds from export records."""
    return first_director_catalog(titles)


def run_catalog_first_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog row per show_id, without writing anything."""
    return build_catalog(read_titles(spark, tables_dir))


CATALOG_FIRST_DIRECTOR_SQL = f"WITH {S.catalog_ctes()} SELECT * FROM catalog"


def stage_metrics(titles: DataFrame) -> DataFrame:
    """The counts of each load stage as (stage, metric, value) rows, zeros included.

    Shows and credits are each counted per show id, and a full outer join of
    the two per-id tables feeds one aggregation that yields every stage's
    counts: ``merged`` rows (n show rows times max(m credits, 1) per id,
    without materialising the join) and catalog rows (ids with a show row)
    included. Credits without an id or show stay in the credit totals. Only the
    distinct director count needs a pass of its own.
    """
    shows = shows_clean(titles)
    credits = director_credits(titles)
    per_id_shows = shows.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("type") == "Movie").alias("n_movies"),
        F.count_if(F.col("type") == "TV Show").alias("n_tv"),
    )
    per_id_credits = credits.groupBy("show_id").agg(F.count(F.lit(1)).alias("m"))
    per_id = per_id_shows.join(per_id_credits, "show_id", "full")

    def total(c) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    has_show = F.col("n").isNotNull()
    totals = per_id.agg(
        total("n").alias("show_rows"),
        total("n_movies").alias("movies"),
        total("n_tv").alias("tv_shows"),
        total("m").alias("credit_rows"),
        total(F.when(has_show, F.col("n") * F.coalesce(F.col("m"), F.lit(1)))).alias("merged_rows"),
        F.count_if(has_show).cast("long").alias("catalog_rows"),
    )
    directors = credits.agg(F.count_distinct("director_name").cast("long").alias("distinct_directors"))

    def rows(df: DataFrame, metrics: list[tuple[str, str, str]]) -> DataFrame:
        entries = [
            F.struct(F.lit(stage).alias("stage"), F.lit(metric).alias("metric"), F.col(c).alias("value"))
            for stage, metric, c in metrics
        ]
        return df.select(F.explode(F.array(*entries)).alias("r")).select("r.*")

    return rows(
        totals,
        [
            ("shows", "rows", "show_rows"),
            ("shows", "movies", "movies"),
            ("shows", "tv_shows", "tv_shows"),
            ("credits", "rows", "credit_rows"),
            ("merged", "rows", "merged_rows"),
            ("catalog", "rows", "catalog_rows"),
        ],
    ).unionByName(rows(directors, [("credits", "distinct_directors", "distinct_directors")]))


def run_stage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit table of the counts the full load reports at each stage."""
    return stage_metrics(read_titles(spark, tables_dir))


STAGE_METRICS_SQL = f"""
WITH {S.director_items_cte()},
credits AS (SELECT DISTINCT {S.nullif_missing('show_id')} AS show_id, title, director_name, content_type FROM items),
shows AS (SELECT {S.clean_show_select()} FROM titles WHERE {S.kept_show()}),
n AS (SELECT show_id, count(*) AS n FROM shows GROUP BY show_id),
m AS (SELECT show_id, count(*) AS m FROM credits WHERE show_id IS NOT NULL GROUP BY show_id)
SELECT 'shows' AS stage, 'rows' AS metric, (SELECT count(*) FROM shows) AS value
UNION ALL SELECT 'shows', 'movies', (SELECT count(*) FROM shows WHERE type = 'Movie')
UNION ALL SELECT 'shows', 'tv_shows', (SELECT count(*) FROM shows WHERE type = 'TV Show')
UNION ALL SELECT 'credits', 'rows', (SELECT count(*) FROM credits)
UNION ALL SELECT 'credits', 'distinct_directors', (SELECT count(DISTINCT director_name) FROM credits)
UNION ALL SELECT 'merged', 'rows',
  (SELECT CAST(coalesce(sum(n.n * coalesce(m.m, 1)), 0) AS BIGINT) FROM n LEFT JOIN m ON n.show_id = m.show_id)
UNION ALL SELECT 'catalog', 'rows', (SELECT count(*) FROM n)
"""


def catalog_publish_checked(
    spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE, table: str = "catalog"
) -> PublishResult:
    """Build the catalog, audit the stored candidate and publish it only if every rule passes."""
    titles = read_titles(spark, tables_dir)
    rules = read_rules(read_table(spark, tables_dir, "load_rules"), "catalog")
    return publish_checked(build_catalog(titles), table, rules, namespace)


def run_catalog_publish_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule failing-row counts of the candidate catalog and whether it was published."""
    return catalog_publish_checked(spark, tables_dir).report


def catalog_load_full(
    spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE, table: str = "catalog"
) -> PublishResult:
    """The weekly full load: build, audit, publish if clean, and record stage counts.

    Stage counts are stored as a new version of ``<table>_stage_metrics``, so
    every load leaves its audit trail. A refused publish is logged with its
    failing rules and leaves the previous catalog current.
    """
    result = catalog_publish_checked(spark, tables_dir, namespace, table)
    metrics = stage_metrics(read_titles(spark, tables_dir))
    write_version(metrics, namespace, f"{table}_stage_metrics")
    return result


def run_catalog_load_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full load and return the catalog rows it built (the stored candidate)."""
    result = catalog_load_full(spark, tables_dir)
    return spark.table(f"{DEFAULT_NAMESPACE}.{result.version}")

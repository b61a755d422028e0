"""The light load: every record lightly cleaned, first record per id, published.

Unlike the full load nothing is parsed: titles are trimmed of spaces, years
stay text, rating and director are filled with ``'Unknown'``. After that the
six values pass through the null-token rule, one row per id is kept (all
records without an id collapse into one row) and the result is audited
against the ``catalog_light`` rules before it is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import sql_text as S
from marquee.functions.text import null_if_missing
from marquee.operators.audit import read_rules
from marquee.operators.cleaning import clean_light
from marquee.plans.profiles import raw_profile
from marquee.sources.catalog_store import DEFAULT_NAMESPACE, PublishResult, publish_checked, write_version
from marquee.sources.tables import LIGHT_COLUMNS, read_table, read_titles


def run_clean_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light cleaning of every export record."""
    return clean_light(read_titles(spark, tables_dir))


def _fill_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END"


CLEAN_LIGHT_SQL = f"""
SELECT rec_no, show_id, type, trim(title, ' ') AS title, release_year,
       {_fill_sql('rating')} AS rating, {_fill_sql('director')} AS director
FROM titles
"""


def light_catalog(titles: DataFrame) -> DataFrame:
    """One light row per show_id from its lowest-rec_no record, NULL ids collapsed into one."""
    light = clean_light(titles).select("rec_no", *[null_if_missing(c).alias(c) for c in LIGHT_COLUMNS])
    first = light.groupBy("show_id").agg(F.min(F.struct("rec_no", *LIGHT_COLUMNS[1:])).alias("first"))
    return first.select("show_id", *[F.col(f"first.{c}").alias(c) for c in LIGHT_COLUMNS[1:]])


LIGHT_CATALOG_SQL = f"""
WITH light AS (
  SELECT rec_no, {', '.join(f'{S.nullif_missing(c)} AS {c}' for c in LIGHT_COLUMNS)} FROM ({CLEAN_LIGHT_SQL})
)
SELECT {', '.join(LIGHT_COLUMNS)} FROM light
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY rec_no) = 1
"""


def catalog_light_load(
    spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE, table: str = "catalog_light"
) -> PublishResult:
    """Build the light catalog, audit it against its rules and publish it all-or-nothing.

    All records without an id make up one row, which doesn't stop it.
    """
    rules = read_rules(read_table(spark, tables_dir, "load_rules"), "catalog_light")
    return publish_checked(light_catalog(read_titles(spark, tables_dir)), table, rules, namespace, keyless_rows=1)


def run_catalog_light_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the light load and return the rows it built (the stored candidate)."""
    result = catalog_light_load(spark, tables_dir)
    return spark.table(f"{DEFAULT_NAMESPACE}.{result.version}")


def type_summary(light: DataFrame) -> DataFrame:
    """One row: total rows and a per-type count array ordered by type, NULL type first."""
    per_type = light.groupBy("type").agg(F.count(F.lit(1)).alias("count"))
    return per_type.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
        F.sort_array(F.collect_list(F.struct("type", "count"))).alias("by_type"),
    )


def run_type_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the light catalog table: grand total and nested counts per type."""
    return type_summary(read_table(spark, tables_dir, "light_shows"))


TYPE_SUMMARY_REPORT_SQL = """
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total,
       coalesce(list({'type': type, 'count': count} ORDER BY type ASC NULLS FIRST), []) AS by_type
FROM (SELECT type, count(*) AS count FROM light_shows GROUP BY type)
"""


def weekly_light_refresh(
    spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE, table: str = "catalog_light"
) -> DataFrame:
    """Profile the raw export, run the light load, then summarise the light catalog that is current afterwards.

    The profile is stored as a new version of ``<table>_raw_profile``. If the load
    is refused, the previously loaded table is summarised.
    """
    write_version(raw_profile(read_titles(spark, tables_dir)), namespace, f"{table}_raw_profile")
    result = catalog_light_load(spark, tables_dir, namespace, table)
    return type_summary(spark.table(f"{namespace}.{result.version}") if result.published else read_table(spark, tables_dir, "light_shows"))


def run_weekly_light_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly entry point of the light catalog."""
    return weekly_light_refresh(spark, tables_dir)


_LIGHT_RULES_SQL = " OR ".join(
    f"length({c}) > (SELECT any_value(max_chars) FROM load_rules WHERE target_table = 'catalog_light' AND column_name = '{c}')" for c in LIGHT_COLUMNS
)
WEEKLY_LIGHT_REFRESH_SQL = f"""
WITH built AS ({LIGHT_CATALOG_SQL}),
refused AS (SELECT count(*) > 0 AS is_refused FROM built WHERE {_LIGHT_RULES_SQL}),
current AS (
  SELECT type FROM built, refused WHERE NOT is_refused UNION ALL SELECT type FROM light_shows, refused WHERE is_refused
)
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total,
       coalesce(list({{'type': type, 'count': count}} ORDER BY type ASC NULLS FIRST), []) AS by_type
FROM (SELECT type, count(*) AS count FROM current GROUP BY type)
"""

"""Analyses of the catalog: distributions, rankings, trends and report labels.

Reports over "the catalog built from the export" rebuild it from ``titles``
with :func:`marquee.plans.full_load.build_catalog`; reports over the published
table read ``loaded_shows`` (or the currently published catalog). Every
ranking orders by count descending, then label ascending in binary order with
NULL last, which also settles ties at a top-k cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import sql_text as S
from marquee.functions.labels import percent_label, share_percent, share_tenths, thousands_label
from marquee.operators.catalog import UNKNOWN_DIRECTOR, first_show_records
from marquee.operators.cleaning import UNKNOWN_GENRE, shows_clean
from marquee.operators.credits import director_credits
from marquee.operators.rankings import frequency_order, number_small, top_k, top_k_per_group, value_counts
from marquee.functions.text import is_missing, split_items, strip_whitespace
from marquee.plans.full_load import build_catalog
from marquee.sources.tables import read_table, read_titles

TOP_K = 10
TREND_SINCE = 2010


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_catalog(read_titles(spark, tables_dir))


def _with_catalog(body: str) -> str:
    return f"WITH {S.catalog_ctes()} {body}"


# ---------------------------------------------------------------- type shares


def type_distribution(catalog: DataFrame) -> DataFrame:
    """Rows and half-up percentage share per type (NULL its own group), numbered by size."""
    counts = value_counts(catalog, "type")
    total = F.sum("n_titles").over(Window.partitionBy())
    shares = counts.withColumn("pct", share_percent(F.col("n_titles"), total))
    return number_small(shares, frequency_order("n_titles", "type")).select("pos", "type", "n_titles", "pct")


def run_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of catalog titles per type."""
    return type_distribution(_catalog(spark, tables_dir))


def _share_sql(n: str, total: str) -> str:
    return f"(({n} * 2000 + {total}) // (2 * {total})) / 10.0"


TYPE_DISTRIBUTION_SQL = _with_catalog(
    f"""SELECT CAST(row_number() OVER (ORDER BY n_titles DESC, type ASC NULLS LAST) AS INTEGER) AS pos,
       type, n_titles, {_share_sql('n_titles', 'sum(n_titles) OVER ()')} AS pct
FROM (SELECT type, count(*) AS n_titles FROM catalog GROUP BY type)"""
)


def type_share_labels(catalog: DataFrame) -> DataFrame:
    """Per type: count, share as text with one decimal (``12.5%``) and count with separators."""
    counts = value_counts(catalog, "type")
    tenths = share_tenths(F.col("n_titles"), F.sum("n_titles").over(Window.partitionBy()))
    return counts.select(
        "type",
        "n_titles",
        percent_label(tenths).alias("pct_label"),
        thousands_label(F.col("n_titles")).alias("n_label"),
    )


def run_type_share_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report labels of the type distribution of the published catalog table."""
    return type_share_labels(read_table(spark, tables_dir, "loaded_shows"))


# ------------------------------------------------------------------ directors


def director_title_counts(catalog: DataFrame) -> DataFrame:
    """Catalog titles per first-listed director, ``'Unknown Director'`` excluded."""
    return value_counts(catalog.filter(F.col("director_name") != UNKNOWN_DIRECTOR), "director_name")


def run_director_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per first-listed director, for every director."""
    return director_title_counts(_catalog(spark, tables_dir))


DIRECTOR_TITLE_COUNTS_SQL = _with_catalog(
    "SELECT director_name, count(*) AS n_titles FROM catalog "
    "WHERE director_name <> 'Unknown Director' GROUP BY director_name"
)


def top_directors(catalog: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k directors with most catalog titles, counting each title under its first director."""
    counts = director_title_counts(catalog)
    return top_k(counts, k, frequency_order("n_titles", "director_name")).select(
        "rank", "director_name", "n_titles"
    )


def run_top_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten directors with most catalog titles."""
    return top_directors(_catalog(spark, tables_dir))


def _top_sql(source: str, key: str, count_col: str, k: int = TOP_K, rank_col: str = "rank") -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY {count_col} DESC, {key} ASC NULLS LAST) AS INTEGER) AS {rank_col},
       {key}, {count_col}
FROM ({source}) ORDER BY {count_col} DESC, {key} ASC NULLS LAST LIMIT {k}"""


TOP_DIRECTORS_SQL = _with_catalog(
    _top_sql(
        "SELECT director_name, count(*) AS n_titles FROM catalog "
        "WHERE director_name <> 'Unknown Director' GROUP BY director_name",
        "director_name",
        "n_titles",
    )
)


def top_directors_per_type(catalog: DataFrame, k: int = 3) -> DataFrame:
    """The k directors with most catalog titles within each type (NULL type its own group)."""
    counts = (
        catalog.filter(F.col("director_name") != UNKNOWN_DIRECTOR)
        .groupBy("type", "director_name")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )
    ranked = top_k_per_group(counts, "type", k, frequency_order("n_titles", "director_name"))
    return ranked.select("type", "rank", "director_name", "n_titles")


def run_top_directors_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three directors with most catalog titles within each type."""
    return top_directors_per_type(_catalog(spark, tables_dir))


TOP_DIRECTORS_PER_TYPE_SQL = _with_catalog(
    """SELECT type, rank, director_name, n_titles FROM (
  SELECT type, director_name, n_titles,
         CAST(row_number() OVER (PARTITION BY type ORDER BY n_titles DESC, director_name ASC) AS INTEGER) AS rank
  FROM (SELECT type, director_name, count(*) AS n_titles FROM catalog
        WHERE director_name <> 'Unknown Director' GROUP BY type, director_name)
) WHERE rank <= 3"""
)


def director_credit_rows(titles: DataFrame) -> DataFrame:
    """Rows per director in the show-credit join, computed without materialising the join.

    A show id with n clean show rows and k credit rows naming director d adds
    n x k rows for d. Both sides are pre-aggregated per id, so a title repeated
    many times costs one row per partition, not n x m joined rows.
    """
    shows_per_id = shows_clean(titles).groupBy("show_id").agg(F.count(F.lit(1)).alias("n"))
    credits_per_name = (
        director_credits(titles)
        .filter(F.col("show_id").isNotNull() & ~is_missing("director_name"))
        .groupBy("show_id", "director_name")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    joined = credits_per_name.join(shows_per_id, "show_id")
    return (
        joined.filter(F.col("director_name") != UNKNOWN_DIRECTOR)
        .groupBy("director_name")
        .agg(F.sum(F.col("n") * F.col("k")).alias("n_rows"))
    )


def top_directors_all_credits(titles: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k directors with most credited show rows when every credit counts."""
    return top_k(director_credit_rows(titles), k, frequency_order("n_rows", "director_name")).select(
        "rank", "director_name", "n_rows"
    )


def run_top_directors_all_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten directors over every credit of every clean show record."""
    return top_directors_all_credits(read_titles(spark, tables_dir))


TOP_DIRECTORS_ALL_CREDITS_SQL = f"""
WITH {S.director_items_cte()},
credits AS (SELECT DISTINCT {S.nullif_missing('show_id')} AS show_id, title, director_name, content_type FROM items),
shows AS (SELECT {S.clean_show_select()} FROM titles WHERE {S.kept_show()}),
merged AS (
  SELECT CASE WHEN c.show_id IS NULL OR {S.missing('c.director_name')} THEN 'Unknown Director'
              ELSE c.director_name END AS director_name
  FROM shows s LEFT JOIN credits c ON s.show_id = c.show_id
)
{_top_sql("SELECT director_name, count(*) AS n_rows FROM merged WHERE director_name <> 'Unknown Director' GROUP BY director_name", "director_name", "n_rows")}
"""


# ---------------------------------------------------------------- year trends


def release_trend(catalog: DataFrame, since: int = TREND_SINCE) -> DataFrame:
    """Catalog titles per release year from ``since`` on, in year order; empty years absent."""
    return (
        catalog.filter(F.col("release_year") >= since)
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("n_titles"))
        .orderBy("release_year")
    )


def run_release_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per release year from 2010 on."""
    return release_trend(_catalog(spark, tables_dir))


RELEASE_TREND_SQL = _with_catalog(
    "SELECT release_year, count(*) AS n_titles FROM catalog WHERE release_year >= 2010 "
    "GROUP BY release_year ORDER BY release_year"
)


def release_trend_by_type(catalog: DataFrame, since: int = TREND_SINCE) -> DataFrame:
    """Catalog titles per (release year, type) from ``since`` on; the NULL type its own group."""
    return (
        catalog.filter(F.col("release_year") >= since)
        .groupBy("release_year", "type")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def run_release_trend_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per release year from 2010 on, split by type."""
    return release_trend_by_type(_catalog(spark, tables_dir))


RELEASE_TREND_BY_TYPE_SQL = _with_catalog(
    "SELECT release_year, type, count(*) AS n_titles FROM catalog WHERE release_year >= 2010 "
    "GROUP BY release_year, type"
)


def peak_release_year(catalog: DataFrame) -> DataFrame:
    """The release year with most titles (smallest year among ties); no row on an empty catalog."""
    counts = catalog.groupBy("release_year").agg(F.count(F.lit(1)).alias("n_titles"))
    return counts.orderBy(F.col("n_titles").desc(), F.col("release_year").asc_nulls_last()).limit(1)


def run_peak_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release year with the most catalog titles."""
    return peak_release_year(_catalog(spark, tables_dir))


PEAK_RELEASE_YEAR_SQL = _with_catalog(
    "SELECT release_year, count(*) AS n_titles FROM catalog GROUP BY release_year "
    "ORDER BY n_titles DESC, release_year ASC NULLS LAST LIMIT 1"
)


# -------------------------------------------------------------------- ratings


def top_ratings(catalog: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent ratings, the ``'Not Rated'`` fill value counted like any other."""
    return top_k(value_counts(catalog, "rating"), k, frequency_order("n_titles", "rating")).select(
        "rank", "rating", "n_titles"
    )


def run_top_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent content ratings of the catalog."""
    return top_ratings(_catalog(spark, tables_dir))


TOP_RATINGS_SQL = _with_catalog(
    _top_sql("SELECT rating, count(*) AS n_titles FROM catalog GROUP BY rating", "rating", "n_titles")
)


def ratings_by_type(catalog: DataFrame) -> DataFrame:
    """Catalog titles per (type, rating) pair that occurs."""
    return catalog.groupBy("type", "rating").agg(F.count(F.lit(1)).alias("n_titles"))


def run_ratings_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per type and rating."""
    return ratings_by_type(_catalog(spark, tables_dir))


RATINGS_BY_TYPE_SQL = _with_catalog("SELECT type, rating, count(*) AS n_titles FROM catalog GROUP BY type, rating")


# ------------------------------------------------------------- titles, genres


def title_length_by_type(catalog: DataFrame) -> DataFrame:
    """Per type: titles and the min, max and mean title length in code points (untrimmed)."""
    n = F.length("title")
    return catalog.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.min(n).alias("min_chars"),
        F.max(n).alias("max_chars"),
        F.avg(n).alias("avg_chars"),
    )


def run_title_length_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title length statistics per type over the catalog."""
    return title_length_by_type(_catalog(spark, tables_dir))


TITLE_LENGTH_BY_TYPE_SQL = _with_catalog(
    "SELECT type, count(*) AS n_titles, CAST(min(length(title)) AS INTEGER) AS min_chars, "
    "CAST(max(length(title)) AS INTEGER) AS max_chars, avg(length(title)) AS avg_chars FROM catalog GROUP BY type"
)


# Durations as exported: minutes for films ("90 min"), seasons for series ("1 Season", "3 Seasons").
DURATION_PATTERN = r"^([0-9]+) (min|Seasons?)$"


def duration_by_type(catalog: DataFrame) -> DataFrame:
    """Per type and duration unit ('min' or 'season'): titles and min, max and mean amount.

    Durations that are missing or not of the exported form make the group
    whose unit and amounts are NULL, so every catalog title is counted once.
    """
    d = F.col("duration")
    ok = d.rlike(DURATION_PATTERN)
    amount = F.when(ok, F.regexp_extract(d, DURATION_PATTERN, 1).try_cast("bigint"))
    unit = F.when(ok, F.when(F.regexp_extract(d, DURATION_PATTERN, 2) == "min", "min").otherwise("season"))
    return (
        catalog.select("type", unit.alias("unit"), amount.alias("amount"))
        .groupBy("type", "unit")
        .agg(
            F.count(F.lit(1)).alias("n_titles"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.avg("amount").alias("avg_amount"),
        )
    )


def run_duration_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film minutes and series seasons per type over the catalog."""
    return duration_by_type(_catalog(spark, tables_dir))


DURATION_BY_TYPE_SQL = _with_catalog(
    f"""SELECT type,
  CASE WHEN regexp_matches(duration, '{DURATION_PATTERN}')
       THEN CASE WHEN regexp_extract(duration, '{DURATION_PATTERN}', 2) = 'min' THEN 'min' ELSE 'season' END END AS unit,
  count(*) AS n_titles, min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS avg_amount
FROM (SELECT *, CASE WHEN regexp_matches(duration, '{DURATION_PATTERN}')
                THEN TRY_CAST(regexp_extract(duration, '{DURATION_PATTERN}', 1) AS BIGINT) END AS amount FROM catalog)
GROUP BY 1, 2"""
)


def top_genres(catalog: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k genres listed by most catalog titles; a genre repeated in one list counts once."""
    items = catalog.select("show_id", F.explode(split_items("listed_in")).alias("_g")).select(
        "show_id", strip_whitespace("_g").alias("genre")
    )
    per_title = items.filter((F.col("genre") != "") & (F.col("genre") != UNKNOWN_GENRE)).distinct()
    counts = per_title.groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"))
    return top_k(counts, k, frequency_order("n_titles", "genre")).select("rank", "genre", "n_titles")


def run_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten genres listed by the most catalog titles."""
    return top_genres(_catalog(spark, tables_dir))


TOP_GENRES_SQL = _with_catalog(
    _top_sql(
        f"""SELECT genre, count(*) AS n_titles FROM (
      SELECT DISTINCT show_id, {S.strip('g')} AS genre
      FROM (SELECT show_id, unnest(string_split(listed_in, ',')) AS g FROM catalog)
    ) WHERE genre <> '' AND genre <> 'Unknown' GROUP BY genre""",
        "genre",
        "n_titles",
    )
)


# ------------------------------------------------------- four-panel analysis


def catalog_analysis_report(catalog: DataFrame, k: int = TOP_K, since: int = TREND_SINCE) -> DataFrame:
    """The four panels of the catalog analysis as (panel, rank, label, n_titles, pct) rows.

    ``type_share`` carries the half-up share in ``pct``; the other panels have
    a NULL ``pct``. ``release_trend`` is ranked by year ascending.
    """
    shares = type_distribution(catalog).select(
        F.lit("type_share").alias("panel"),
        F.col("pos").alias("rank"),
        F.col("type").alias("label"),
        "n_titles",
        "pct",
    )
    directors = top_directors(catalog, k).select(
        F.lit("top_directors").alias("panel"), "rank", F.col("director_name").alias("label"), "n_titles",
        F.lit(None).cast("double").alias("pct"),
    )
    trend = release_trend(catalog, since)
    trend = trend.select(
        F.lit("release_trend").alias("panel"),
        F.row_number().over(Window.orderBy("release_year")).alias("rank"),
        F.col("release_year").cast("string").alias("label"),
        "n_titles",
        F.lit(None).cast("double").alias("pct"),
    )
    ratings = top_ratings(catalog, k).select(
        F.lit("top_ratings").alias("panel"), "rank", F.col("rating").alias("label"), "n_titles",
        F.lit(None).cast("double").alias("pct"),
    )
    return shares.unionByName(directors).unionByName(trend).unionByName(ratings)


def run_catalog_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-panel analysis of the published catalog table."""
    return catalog_analysis_report(read_table(spark, tables_dir, "loaded_shows"))


def _panels_sql(source: str) -> str:
    return f"""WITH c AS ({source})
SELECT 'type_share' AS panel,
       CAST(row_number() OVER (ORDER BY n_titles DESC, type ASC NULLS LAST) AS INTEGER) AS rank,
       type AS label, n_titles, {_share_sql('n_titles', 'sum(n_titles) OVER ()')} AS pct
FROM (SELECT type, count(*) AS n_titles FROM c GROUP BY type)
UNION ALL
SELECT 'top_directors', rank, director_name, n_titles, CAST(NULL AS DOUBLE) FROM (
  {_top_sql("SELECT director_name, count(*) AS n_titles FROM c WHERE director_name <> 'Unknown Director' GROUP BY director_name", "director_name", "n_titles")}
)
UNION ALL
SELECT 'release_trend', CAST(row_number() OVER (ORDER BY release_year) AS INTEGER), CAST(release_year AS VARCHAR),
       n_titles, CAST(NULL AS DOUBLE)
FROM (SELECT release_year, count(*) AS n_titles FROM c WHERE release_year >= 2010 GROUP BY release_year)
UNION ALL
SELECT 'top_ratings', rank, rating, n_titles, CAST(NULL AS DOUBLE) FROM (
  {_top_sql("SELECT rating, count(*) AS n_titles FROM c GROUP BY rating", "rating", "n_titles")}
)"""


CATALOG_ANALYSIS_REPORT_SQL = _panels_sql("SELECT * FROM loaded_shows")

TYPE_SHARE_LABELS_SQL = f"""
SELECT type, n_titles,
       CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) || '%' AS pct_label,
       format('{{:,}}', n_titles) AS n_label
FROM (
  SELECT type, n_titles, (n_titles * 2000 + sum(n_titles) OVER ()) // (2 * sum(n_titles) OVER ()) AS t
  FROM (SELECT type, count(*) AS n_titles FROM loaded_shows GROUP BY type)
)
"""


# --------------------------------------------------------------------- growth

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december")
_WRITTEN_DATE = f"(?i)^({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}})$"
_ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def date_added(text: Column) -> Column:
    """The date written as ``July 4, 2013`` or ``2013-07-04``; NULL for other texts and days that don't exist."""
    text = strip_whitespace(text)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(F.regexp_extract(text, _WRITTEN_DATE, 1)))
    day, year = F.regexp_extract(text, _WRITTEN_DATE, 2), F.regexp_extract(text, _WRITTEN_DATE, 3)
    written = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(_WRITTEN_DATE), written).when(text.rlike(_ISO_DATE), text).try_cast("date")


def titles_added_by_month(titles: DataFrame) -> DataFrame:
    """Catalog titles added to the service per calendar month, with the running total.

    Months without titles are absent. Titles without a readable date make up one row
    without month and total. The running total goes over one row per month.
    """
    month = F.trunc(date_added(F.col("date_added")), "month").alias("month")
    counts = first_show_records(titles, "date_added").groupBy(month).agg(F.count("*").alias("n_titles"))
    so_far = F.sum(F.when(F.col("month").isNotNull(), F.col("n_titles"))).over(Window.orderBy(F.col("month").asc_nulls_first()))
    return counts.withColumn("n_total", so_far)


def run_titles_added_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of the catalog by the date on which titles were added."""
    return titles_added_by_month(read_titles(spark, tables_dir))


TITLES_ADDED_BY_MONTH_SQL = f"""
WITH first AS (
  SELECT {S.strip('date_added')} AS d FROM titles WHERE {S.kept_show()}
  QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY rec_no) = 1
),
dated AS (
  SELECT CASE WHEN regexp_matches(d, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(d AS DATE)
              WHEN regexp_matches(d, '^[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}$') THEN try_strptime(d, '%B %d, %Y')::DATE END AS day
  FROM first
),
counts AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_titles FROM dated GROUP BY 1)
SELECT month, n_titles,
       CASE WHEN month IS NOT NULL THEN CAST(sum(n_titles) FILTER (month IS NOT NULL) OVER (ORDER BY month NULLS FIRST) AS BIGINT) END AS n_total
FROM counts
"""

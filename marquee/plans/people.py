"""Everyone who directs or acts in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import sql_text as S
from marquee.functions.text import is_missing, split_stripped
from marquee.operators.catalog import first_show_records
from marquee.operators.cleaning import clean_show_columns
from marquee.sources.tables import read_titles


def people_profiles(titles: DataFrame) -> DataFrame:
    """Per person the catalog titles in each role, the span of release years, and the closest partner.

    A name counts once per title and role, and is one person in both. The partner is
    the other name with most shared titles, the first in binary order among equals.
    """
    cleaned = dict(zip(("rec_no", "show_id", "type", "title", "year"), clean_show_columns(titles), strict=False))
    records = first_show_records(titles.withColumn("year", cleaned["year"]), "director", "cast", "year")

    def names(role: str):
        return F.coalesce(F.when(~is_missing(role), F.array_distinct(split_stripped(role))), F.array().cast("array<string>"))

    listed = records.select("year", names("director").alias("directors"), names("cast").alias("actors"))
    listed = listed.withColumn("people", F.array_union("directors", "actors"))
    persons = listed.withColumn("person", F.explode("people"))
    profiles = persons.groupBy("person").agg(
        F.count_if(F.array_contains("directors", F.col("person"))).alias("n_directed"),
        F.count_if(F.array_contains("actors", F.col("person"))).alias("n_acted"),
        F.count("*").alias("n_titles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    # Each pair is counted once, in binary order, and turned round when its count is known.
    pairs = persons.select("person", F.explode(F.filter("people", lambda other: other > F.col("person"))).alias("partner"))
    counted = pairs.groupBy("person", "partner").agg(F.count("*").alias("n"))
    turned = F.struct(F.col("partner").alias("person"), F.col("person").alias("partner"))
    shared = counted.select("n", F.explode(F.array(F.struct("person", "partner"), turned)).alias("pair")).select("pair.*", "n")
    closest = shared.groupBy("person").agg(F.min(F.struct((-F.col("n")).alias("n"), "partner")).alias("best"))
    return profiles.join(closest, "person", "left").select(
        *profiles.columns, F.col("best.partner").alias("partner"), F.coalesce(-F.col("best.n"), F.lit(0)).alias("n_shared")
    )


def run_people_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of all directors and actors of the catalog built from the export."""
    return people_profiles(read_titles(spark, tables_dir))


def _role_sql(role: str) -> str:
    item = S.strip("item")
    return f"""SELECT DISTINCT show_id, release_year, '{role}' AS role, {item} AS person
  FROM (SELECT show_id, release_year, unnest(string_split("{role}", ',')) AS item FROM first WHERE {S.present(f'"{role}"')}) WHERE {item} <> ''"""


PEOPLE_PROFILES_SQL = f"""
WITH first AS (
  SELECT show_id, "director", "cast", {S.year_int('release_year')} AS release_year FROM titles WHERE {S.kept_show()}
  QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY rec_no) = 1
),
roles AS ({_role_sql('director')} UNION ALL {_role_sql('cast')}),
people AS (SELECT DISTINCT show_id, person FROM roles),
shared AS (
  SELECT a.person, b.person AS partner, count(*) AS n FROM people a JOIN people b ON a.show_id = b.show_id AND a.person <> b.person
  GROUP BY a.person, b.person QUALIFY row_number() OVER (PARTITION BY a.person ORDER BY count(*) DESC, b.person) = 1
)
SELECT r.person, count(*) FILTER (role = 'director') AS n_directed, count(*) FILTER (role = 'cast') AS n_acted,
       count(DISTINCT show_id) AS n_titles, min(release_year) AS first_year, max(release_year) AS last_year,
       any_value(s.partner) AS partner, coalesce(any_value(s.n), 0) AS n_shared
FROM roles r LEFT JOIN shared s ON r.person = s.person GROUP BY r.person
"""

"""Approximate counts over the export and the catalog, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.approx import approx_distinct, approx_quantiles, approx_top_k
from marquee.operators.catalog import UNKNOWN_DIRECTOR
from marquee.operators.credits import director_items
from marquee.plans.full_load import build_catalog
from marquee.sources.tables import read_titles

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_directors(titles: DataFrame) -> DataFrame:
    """Estimated distinct director names of the credit bridge ('' included), relative error ~1%.

    The bridge's names are exactly the names of the exploded items, so the
    sketch is fed from the items directly and no de-duplicating shuffle is needed.
    """
    return director_items(titles).agg(approx_distinct("director_name").cast("long").alias("n_directors_est"))


def run_approx_distinct_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct director names."""
    return approx_distinct_directors(read_titles(spark, tables_dir))


def approx_distinct_ids_by_file(titles: DataFrame) -> DataFrame:
    """Per export file: exact record count and estimated distinct show ids."""
    return titles.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("n_rows"), approx_distinct("show_id").cast("long").alias("n_ids_est")
    )


def run_approx_distinct_ids_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct show ids per export file."""
    return approx_distinct_ids_by_file(read_titles(spark, tables_dir))


def approx_title_length_quantiles(titles: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of raw title length (code points)."""
    with_title = titles.filter(F.col("title").isNotNull())
    q = approx_quantiles(with_title, F.length("title"), QUANTILES)
    return q.select(F.col("q").cast("double").alias("q"), F.col("est").cast("int").alias("chars_est"))


def run_approx_title_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate title length quantiles."""
    return approx_title_length_quantiles(read_titles(spark, tables_dir))


def approx_top_directors(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k directors with most catalog titles by Misra-Gries estimates (error below N/2001)."""
    named = catalog.filter(F.col("director_name") != UNKNOWN_DIRECTOR)
    top = approx_top_k(named, "director_name", k)
    return top.select(F.col("rank").cast("int").alias("rank"), "director_name", F.col("n_est").alias("n_titles_est"))


def run_approx_top_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top ten directors of the catalog."""
    return approx_top_directors(build_catalog(read_titles(spark, tables_dir)))

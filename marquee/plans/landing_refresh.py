"""The weekly refresh from landing files: ingest, rebuild the catalog from all records, publish.

Export records are those of the titles table and, after them, the accepted landing
records. Landing records have no record number of their own. Their order is that of
their files' arrival, then of the files' names, then of their place in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.audit import read_rules
from marquee.plans.full_load import build_catalog
from marquee.plans.ingest import ingested
from marquee.sources.batch_store import BatchStore
from marquee.sources.catalog_store import DEFAULT_NAMESPACE, PublishResult, publish_checked
from marquee.sources.tables import EXPORT_FIELDS, read_table, read_titles


def all_records(titles: DataFrame, landed: BatchStore) -> DataFrame:
    """All export records with their order in ``rec_no``.

    ``rec_no`` holds arrival, file and number. The first two are NULL for the
    records of ``titles``, which therefore come first.
    """
    number = F.struct(F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.lit(None).cast("string").alias("export_file"), F.col("rec_no"))
    later = landed.read("accepted").join(landed.read("files"), "export_file")
    later_number = F.struct("landed_at", "export_file", F.col("record_no").alias("rec_no"))
    return titles.select(number.alias("rec_no"), *EXPORT_FIELDS).union(later.select(later_number.alias("rec_no"), *EXPORT_FIELDS))


def landing_catalog_refresh(
    spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE, table: str = "catalog"
) -> PublishResult:
    """Load new landing files, then build, audit and publish the catalog of all records.

    A file is loaded once, so a second run adds no record and builds the same
    catalog. If a rule fails, the previous catalog stays current.
    """
    records = all_records(read_titles(spark, tables_dir), ingested(spark, tables_dir))
    rules = read_rules(read_table(spark, tables_dir, "load_rules"), "catalog")
    return publish_checked(build_catalog(records), table, rules, namespace)


def run_landing_catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh and return the catalog rows it built, whether or not they were published."""
    result = landing_catalog_refresh(spark, tables_dir)
    return spark.table(f"{DEFAULT_NAMESPACE}.{result.version}")

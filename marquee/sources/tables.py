"""Schemas of the catalog's tables and readers that apply them.

Reading with a declared schema keeps every export field as text, whatever a
file's own metadata says, and lets Spark prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve fields of an export record, in export order.
EXPORT_FIELDS: tuple[str, ...] = (
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

TITLES_SCHEMA = T.StructType(
    [
        T.StructField("rec_no", T.LongType(), False),
        T.StructField("export_file", T.StringType(), False),
        T.StructField("modified_at", T.TimestampNTZType(), False),
    ]
    + [T.StructField(name, T.StringType(), True) for name in EXPORT_FIELDS]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
)

# Columns of the full catalog table, in table order.
CATALOG_COLUMNS: tuple[str, ...] = (
    "show_id",
    "type",
    "title",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
    "director_name",
    "content_type",
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name == "release_year" else T.StringType(), True)
        for name in CATALOG_COLUMNS
    ]
)

# Columns of the light catalog table, in table order.
LIGHT_COLUMNS: tuple[str, ...] = ("show_id", "type", "title", "release_year", "rating", "director")

LIGHT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in LIGHT_COLUMNS])

LOAD_RULES_SCHEMA = T.StructType(
    [
        T.StructField("target_table", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("max_chars", T.IntegerType(), True),
        T.StructField("is_key", T.BooleanType(), False),
    ]
)

SCHEMAS = {
    "titles": TITLES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "loaded_shows": CATALOG_SCHEMA,
    "light_shows": LIGHT_SCHEMA,
    "load_rules": LOAD_RULES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the catalog's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records: rec_no, export_file, modified_at and the twelve text fields."""
    return read_table(spark, tables_dir, "titles")

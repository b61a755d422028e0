"""CSV sources and sinks.

* :func:`read_csv_quoted` -- header CSV whose quoted fields may hold commas,
  doubled quotes and newlines (``multiLine``; one task per file).
* :func:`write_csv_export` / :func:`read_csv_export` -- a catalog export that
  reads back to exactly the same rows (whitespace kept, NULL as an empty field).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.tables import CATALOG_SCHEMA

_EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}
#: Separators, quotes and line ends anywhere, or Unicode white space at either end.
_NEEDS_QUOTES = r'(?U)[,"\n\r]|^\s|\s\z'


def read_csv_quoted(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV honouring quoted commas, doubled quotes and newlines; all columns text."""
    reader = spark.read.options(**_EXPORT_OPTIONS).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _csv_field(name: str) -> Column:
    """A column's values as CSV fields, quoted only where reading them back needs it."""
    value = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(_NEEDS_QUOTES), quoted).otherwise(F.coalesce(value, F.lit("")))


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV into the new folder ``path``.

    Fields with a comma, quote, newline, carriage return or outer whitespace
    are quoted with inner quotes doubled; NULL is an empty unquoted field.
    Every file begins with the header; a table without rows gives no header.
    The folder must not exist yet; nothing is deleted.
    """
    names = df.columns
    header = ",".join('"' + n.replace('"', '""') + '"' if re.search(r'[,"\s]', n) else n for n in names)
    line = F.concat_ws(",", *[_csv_field(f"`{n.replace('`', '``')}`") for n in names])
    # The lower 33 bits of these ids number the rows of a partition, and a partition becomes one file.
    is_first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = df.select(F.when(is_first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder written by :func:`write_csv_export` back with the catalog schema."""
    return read_csv_quoted(spark, path, schema or CATALOG_SCHEMA)

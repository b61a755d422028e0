"""Moving catalog tables to and from a relational database over JDBC.

All three jobs use Spark's JDBC data source, so every executor opens its own
connection and the rows never pass through the Spark driver:

* :func:`export_catalog` audits the rows against their column rules first and
  writes nothing when a rule fails; otherwise it replaces the database table's
  contents in batched inserts that name their columns, so the database
  table's column order does not matter;
* :func:`scan_by_ranges` reads a table as several parallel range queries on a
  numeric column. The first range is open below (and takes NULLs), the last is
  open above, so any bounds return every row exactly once;
* :func:`grouped_counts` runs the grouping inside the database and transfers
  only the groups.

The caller supplies the JDBC URL and connection properties (user, password,
driver class); nothing here names a particular database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.audit import ColumnRule, constraint_violations

DEFAULT_BATCH_SIZE = 10_000


class ValidationError(RuntimeError):
    """Raised when rows fail their column rules and are therefore not written."""

    def __init__(self, failures: list[tuple]):
        super().__init__(f"rows fail their column rules: {failures}")
        self.failures = failures


def _reader(spark: SparkSession, url: str, properties: dict[str, str]):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    num_connections: int | None = None,
) -> None:
    """Replace ``table``'s contents with ``df``'s rows, inserted by column name.

    The table is truncated rather than dropped, so its own column types,
    order and grants stay; a missing table is created from ``df``'s schema.
    ``num_connections`` bounds how many tasks write at once.
    """
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    if num_connections:
        writer = writer.option("numPartitions", str(num_connections))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def export_catalog(
    catalog: DataFrame,
    rules: list[ColumnRule],
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Audit, then write the catalog rows to the database table; return the table read back.

    The audit is one aggregation over the rows; only its per-rule counts reach
    the driver. A failing rule raises :class:`ValidationError` before any write.
    """
    report = constraint_violations(catalog, rules)
    failures = [tuple(r) for r in report.filter(F.col("n_rows") > 0).collect()]
    if failures:
        raise ValidationError(failures)
    write_table(catalog, url, table, properties, batch_size)
    return _reader(catalog.sparkSession, url, properties).option("dbtable", table).load().select(*catalog.columns)


def range_predicates(column: str, lower: int, upper: int, num_ranges: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``num_ranges`` ranges that cover every row once.

    The inner bounds are evenly spaced between ``lower`` and ``upper``; the
    first clause also takes values below ``lower`` and NULLs, the last those
    at or above its start, so rows outside the bounds are still read.
    """
    if num_ranges < 1:
        raise ValueError("num_ranges must be at least 1")
    if num_ranges == 1 or upper <= lower:
        return ["1 = 1"]
    step = (upper - lower) / num_ranges
    cuts = sorted({int(lower + i * step) for i in range(1, num_ranges)})
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def scan_by_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_ranges: int,
    properties: dict[str, str],
) -> DataFrame:
    """Read the whole table as ``num_ranges`` parallel range queries on ``column``."""
    return spark.read.jdbc(
        url, table, predicates=range_predicates(column, lower, upper, num_ranges), properties=properties
    )


def grouped_counts(
    spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str], count_name: str = "n_rows"
) -> DataFrame:
    """``key, count`` per distinct key value, computed by the database (NULL is its own group)."""
    query = f"SELECT {key}, COUNT(*) AS {count_name} FROM {table} GROUP BY {key}"
    counts = _reader(spark, url, properties).option("query", query).load()
    return counts.select(F.col(key), F.col(count_name).cast("long").alias(count_name))

"""Counting, ranking and top-k over aggregated rows.

Top-k goes through ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those are merged, so no task ever holds more than k rows per partition. Per-group
top-k uses ``row_number() <= k``, which Spark turns into a ``WindowGroupLimit``
on both sides of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import split_items, strip_whitespace


def value_counts(df: DataFrame, key: str, count_col: str = "n_titles", keep_null: bool = True) -> DataFrame:
    """Rows per value of ``key``; the NULL value is its own group unless ``keep_null`` is False."""
    src = df if keep_null else df.filter(F.col(key).isNotNull())
    return src.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def frequency_order(count_col: str, key: str) -> list[Column]:
    """Count descending, then key ascending in binary order with NULL last."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def top_k(counts: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1; ties at the cut follow ``order``."""
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    counts: DataFrame, group: str, k: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows by ``order`` within each value of ``group`` (NULL its own group)."""
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def number_small(df: DataFrame, order: list[Column], col: str = "pos") -> DataFrame:
    """Number the rows of a small aggregated result (such as one row per type) from 1."""
    return df.withColumn(col, F.row_number().over(Window.orderBy(*order)))


def split_distinct_items(df: DataFrame, id_col: str, list_col: str, item_col: str) -> DataFrame:
    """Distinct (id, item) pairs from a comma-separated list, items stripped and non-empty."""
    items = df.select(id_col, F.explode(split_items(list_col)).alias("_raw"))
    stripped = items.select(id_col, strip_whitespace("_raw").alias(item_col))
    return stripped.filter(F.col(item_col) != "").distinct()

"""Auditing tables against their column rules, and profiling export fields.

Column rules live in a small control table (``load_rules``): per target table
and column, an optional maximum length in characters and a key flag. Rules
are configuration, a few per column of a table, so they are read to the driver and
turned into aggregate expressions; the audited data itself is scanned once,
grouped by its key with partial aggregation, and never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import NULL_TOKENS, WHITE_SPACE_CLASS, strip_whitespace

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("max_chars", T.IntegerType(), True),
        T.StructField("n_rows", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class ColumnRule:
    column_name: str
    ordinal: int
    max_chars: int | None
    is_key: bool


def read_rules(rules: DataFrame, target_table: str) -> list[ColumnRule]:
    """The rules of one target table, in column order (duplicate rule rows count once)."""
    rows = (
        rules.filter(F.col("target_table") == target_table)
        .select("column_name", "ordinal", "max_chars", "is_key")
        .distinct()
        .orderBy("ordinal", "column_name")
        .collect()
    )
    return [ColumnRule(r.column_name, r.ordinal, r.max_chars, bool(r.is_key)) for r in rows]


def constraint_violations(df: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """One row per rule with its count of failing rows, zeros included.

    ``too_long`` for every column with a maximum length (length in code points;
    NULL is never too long); for the key ``key_missing`` (NULL keys) and
    ``key_repeated`` (non-NULL keys minus distinct non-NULL keys). Several key
    columns make up one key, which is NULL if any of them is.
    """
    spark = df.sparkSession
    keys = [r for r in rules if r.is_key]
    limited = [r for r in rules if r.max_chars is not None]
    if not rules:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    long_flags = {
        f"_long_{i}": F.count_if(F.length(F.col(r.column_name)) > r.max_chars) for i, r in enumerate(limited)
    }
    if keys:
        columns = [F.col(r.column_name) for r in keys]
        key = F.when(reduce(and_, [c.isNotNull() for c in columns]), F.struct(*columns) if len(keys) > 1 else columns[0])
        per_key = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"), *[
            v.alias(k) for k, v in long_flags.items()
        ])
        totals = per_key.agg(
            F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).alias("_missing"),
            F.coalesce(F.sum(F.when(F.col("_key").isNotNull(), F.col("_n") - 1)), F.lit(0)).alias("_repeated"),
            *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in long_flags],
        )
    else:
        totals = df.agg(*[v.alias(k) for k, v in long_flags.items()])
    entries = [
        F.struct(
            F.lit("too_long").alias("rule"),
            F.lit(r.column_name).alias("column_name"),
            F.lit(r.max_chars).cast("int").alias("max_chars"),
            F.col(f"_long_{i}").cast("long").alias("n_rows"),
        )
        for i, r in enumerate(limited)
    ]
    for name in [", ".join(r.column_name for r in keys)] if keys else []:
        entries.append(
            F.struct(
                F.lit("key_missing").alias("rule"),
                F.lit(name).alias("column_name"),
                F.lit(None).cast("int").alias("max_chars"),
                F.col("_missing").cast("long").alias("n_rows"),
            )
        )
        entries.append(
            F.struct(
                F.lit("key_repeated").alias("rule"),
                F.lit(name).alias("column_name"),
                F.lit(None).cast("int").alias("max_chars"),
                F.col("_repeated").cast("long").alias("n_rows"),
            )
        )
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def column_null_profile(df: DataFrame, cols: tuple[str, ...], tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Per column: rows, NULLs, missing (NULL or token), padded values and distinct values.

    The counts come from one pass that unpivots the columns into
    (column_name, value) pairs and aggregates per pair first, so a value
    repeated across many rows is shuffled once per partition. A table without
    rows gives zeros.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    padded = strip_whitespace(F.col("value"), WHITE_SPACE_CLASS) != F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(
            F.sum(F.when(F.col("value").isNull() | F.col("value").isin(list(tokens)), F.col("n"))), F.lit(0)
        ).alias("n_missing"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & padded, F.col("n"))), F.lit(0)).alias("n_padded"),
        F.count("value").alias("n_distinct"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in profile.columns[1:]]
    return names.join(profile, "column_name", "left").select("column_name", *counts)

"""Micro-batch tables: each batch writes its own partition, a replay overwrites it.

A streaming job that writes through ``foreachBatch`` may see a batch twice
after a failure (the batch ran, the checkpoint did not record it). Writing
batch ``n`` to ``<table>/batch_id=n`` with overwrite makes the replay replace
the first attempt instead of adding to it, so every batch lands exactly once.
Readers see the union of all batches, or the newest row per key. Of a long log
they read only the last merged state and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marquee.sources.batch_store import BatchStore

BATCH_COLUMN = "batch_id"
#: Batches after which a log's state is merged.
MERGE_EVERY = 32


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType(), True)])


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Every written batch as one table with a ``batch_id`` column (empty if none yet)."""
    full = _with_batch(schema)
    try:
        return spark.read.schema(full).option("basePath", table_dir).parquet(f"{table_dir}/{BATCH_COLUMN}=*")
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its newest batch (an upsert log read as a table).

    One ``groupBy`` on the key with map-side partial aggregation; a key that
    changed in many batches is reduced before the shuffle.
    """
    values = [c for c in batches.columns if c not in keys and c != BATCH_COLUMN]
    newest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def current_rows(spark: SparkSession, log_dir: str, schema: T.StructType, keys: list[str], merge_every: int = MERGE_EVERY) -> DataFrame:
    """The newest row of each key in an upsert log.

    Once ``merge_every`` batches have come since the last merged state, a new one is
    written, so reading doesn't take longer as the log grows.
    """
    merged = BatchStore(spark, f"{log_dir}_merged", {"rows": _with_batch(schema)})
    state = merged.read("rows", last=1)
    reached = state.agg(F.max(BATCH_COLUMN)).first()[0]
    newer = read_batches(spark, log_dir, schema).filter(F.col(BATCH_COLUMN) > (-1 if reached is None else reached))
    waiting, newest = newer.agg(F.count_distinct(BATCH_COLUMN), F.max(BATCH_COLUMN)).first()
    rows = latest_per_key(state.unionByName(newer), keys)
    if waiting < merge_every:
        return rows
    merged.add({"rows": rows.withColumn(BATCH_COLUMN, F.lit(newest))})
    return merged.read("rows", last=1).drop(BATCH_COLUMN)

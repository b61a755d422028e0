"""Continuous jobs over export records arriving as a stream.

Each job keeps its running aggregate in Spark's state store (restartable from
the checkpoint) and writes the rows a micro-batch changed to an upsert log
(:mod:`marquee.streaming.tables`), whose newest row per key is the current
table. Because the aggregates are minima, counts and sums, the final table does
not depend on where the batch boundaries fall.

Each ``run_*`` function processes what has arrived so far from the titles
table, resuming from saved progress, and returns the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.catalog import first_director_catalog
from marquee.plans.profiles import raw_type_counts
from marquee.session import state_dir
from marquee.sources.tables import CATALOG_SCHEMA, table_path
from marquee.streaming.sources import run_until_caught_up, table_stream
from marquee.streaming.tables import current_rows, write_batch

# Calendar weeks run Monday to Monday; Spark's windows start at the epoch, a
# Thursday, so a weekly window is shifted by four days to start on Mondays.
WEEK = "7 days"
WEEK_START_OFFSET = "4 days"

# How far behind the newest modification time a record may arrive and still count.
DEFAULT_LATENESS = "14 days"


def _upsert_log(changes: DataFrame, log_dir: str, checkpoint: str) -> None:
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, log_dir, batch_id)
    )
    run_until_caught_up(writer, checkpoint)


def _paths(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    root = state_dir(spark, job, table_path(tables_dir, "titles"))
    return f"{root}/table", f"{root}/checkpoint"


# --- running type counts -----------------------------------------------------

TYPE_COUNTS_SCHEMA = T.StructType([T.StructField("type", T.StringType()), T.StructField("n_rows", T.LongType())])


def start_type_counts(records: DataFrame, log_dir: str, checkpoint: str) -> None:
    """Keep per-type record counts of a stream up to date in an upsert log."""
    _upsert_log(raw_type_counts(records), log_dir, checkpoint)


def current_type_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    return current_rows(spark, log_dir, TYPE_COUNTS_SCHEMA, ["type"])


def run_stream_raw_type_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of export records per exact type value."""
    log_dir, checkpoint = _paths(spark, "stream_raw_type_counts", tables_dir)
    start_type_counts(table_stream(spark, tables_dir, "titles", max_files_per_trigger), log_dir, checkpoint)
    return current_type_counts(spark, log_dir)


# --- records per calendar week, late records included -------------------------

WEEK_IDS_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.TimestampNTZType()),
        T.StructField("show_id", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def week_of(ts: str) -> F.Column:
    """Start of the Monday-to-Monday calendar week holding ``ts``."""
    return F.window(ts, WEEK, WEEK, WEEK_START_OFFSET).start


def start_weekly_ids(records: DataFrame, log_dir: str, checkpoint: str) -> None:
    """Keep record counts per (week, show_id) of a stream; no record is too late.

    Keying the state by id as well as week lets the distinct-id count of a week
    be exact however its records are spread over batches.
    """
    counts = records.groupBy(week_of("modified_at").alias("week_start"), "show_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    _upsert_log(counts, log_dir, checkpoint)


def current_weekly_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """week_start, n_rows (records) and n_ids (distinct non-NULL show ids) per week."""
    per_id = current_rows(spark, log_dir, WEEK_IDS_SCHEMA, ["week_start", "show_id"])
    return per_id.groupBy("week_start").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count("show_id").alias("n_ids")
    )


def run_stream_records_per_week(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Export records per calendar week of modification time, late records counted."""
    log_dir, checkpoint = _paths(spark, "stream_records_per_week", tables_dir)
    start_weekly_ids(table_stream(spark, tables_dir, "titles", max_files_per_trigger), log_dir, checkpoint)
    return current_weekly_counts(spark, log_dir)


# --- weekly counts with a lateness bound ---------------------------------------

FINAL_WEEKS_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.TimestampNTZType()),
        T.StructField("week_end", T.TimestampNTZType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def _epoch_ntz() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _epoch() -> F.Column:
    return F.timestamp_seconds(F.lit(0))


def _as_instant(wall_clock: F.Column) -> F.Column:
    """The instant whose UTC clock reads ``wall_clock`` (exact, whatever the session zone)."""
    return _epoch() + (wall_clock - _epoch_ntz())


def _as_wall_clock(instant: F.Column) -> F.Column:
    return _epoch_ntz() + (instant - _epoch())


def final_weekly_counts(records: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Weekly record counts emitted once a week can no longer change.

    The watermark trails the newest modification time seen by ``lateness``;
    records older than it are dropped, and a week is written when the
    watermark passes its end, so its state is freed and its row is final.
    Watermarks need zoned timestamps, so the stored wall-clock times are read
    as UTC instants for windowing and turned back afterwards.
    """
    weekly = (
        records.withColumn("event_time", _as_instant(F.col("modified_at")))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", WEEK, WEEK, WEEK_START_OFFSET).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return weekly.select(
        _as_wall_clock(F.col("w.start")).alias("week_start"),
        _as_wall_clock(F.col("w.end")).alias("week_end"),
        "n_rows",
    )


def run_stream_late_rows_dropped(
    spark: SparkSession,
    tables_dir: str,
    max_files_per_trigger: int | None = None,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Final weekly record counts of the weeks the watermark has closed."""
    root = state_dir(spark, "stream_late_rows_dropped", table_path(tables_dir, "titles"), lateness)
    out_dir = f"{root}/table"
    weekly = final_weekly_counts(table_stream(spark, tables_dir, "titles", max_files_per_trigger), lateness)
    writer = weekly.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    run_until_caught_up(writer, f"{root}/checkpoint")
    return spark.read.schema(FINAL_WEEKS_SCHEMA).parquet(out_dir)


# --- catalog maintained from a stream ------------------------------------------


def start_first_wins_catalog(records: DataFrame, log_dir: str, checkpoint: str) -> None:
    """Keep the first-director catalog of a stream of export records up to date.

    The per-id state holds the lowest clean show record and the lowest
    (rec_no, position) director item seen so far; a batch rewrites only the
    ids whose minimum changed.
    """
    _upsert_log(first_director_catalog(records), log_dir, checkpoint)


def current_catalog(spark: SparkSession, log_dir: str) -> DataFrame:
    return current_rows(spark, log_dir, CATALOG_SCHEMA, ["show_id"])


def run_stream_catalog_first_wins(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The catalog (first show record, first-listed director per id) kept from a stream."""
    log_dir, checkpoint = _paths(spark, "stream_catalog_first_wins", tables_dir)
    start_first_wins_catalog(table_stream(spark, tables_dir, "titles", max_files_per_trigger), log_dir, checkpoint)
    return current_catalog(spark, log_dir)


# Reference SQL (DuckDB) for the final state of the continuous jobs.
RECORDS_PER_WEEK_SQL = """
SELECT CAST(date_trunc('week', modified_at) AS TIMESTAMP) AS week_start,
       count(*) AS n_rows,
       count(DISTINCT show_id) AS n_ids
FROM titles
GROUP BY 1
"""

"""Ingesting landing CSV files continuously as they arrive.

Landing lines stream in as Parquet files; all lines of one landing file arrive
in the same micro-batch. Each batch is parsed with the batch parser
(:mod:`marquee.plans.ingest`), its accepted records and rejects are written to
the batch's own partition of two upsert logs, and the files it handled are
recorded in a third. A landing file already recorded by an earlier batch is
skipped, so a file that is delivered again is not loaded twice, and a replayed
batch overwrites its own first attempt (see :mod:`marquee.streaming.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.ingest import accepted, parse_landing, rejects
from marquee.session import state_dir
from marquee.sources.tables import EXPORT_FIELDS, table_path
from marquee.streaming.sources import run_until_caught_up, table_stream
from marquee.streaming.tables import BATCH_COLUMN, read_batches, write_batch

ACCEPTED_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType()), T.StructField("record_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in EXPORT_FIELDS]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

FILES_SCHEMA = T.StructType([T.StructField("export_file", T.StringType())])


class LandingIngest:
    """The three tables of a continuous landing ingest under one folder.

    ``accepted``: records loaded; ``quarantine``: rejected files and records;
    ``files``: landing files handled, each by exactly one batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.accepted_dir = f"{root}/accepted"
        self.quarantine_dir = f"{root}/quarantine"
        self.files_dir = f"{root}/files"
        self.checkpoint = f"{root}/checkpoint"

    def _done_before(self, batch_id: int) -> DataFrame:
        files = read_batches(self.spark, self.files_dir, FILES_SCHEMA)
        return files.filter(F.col(BATCH_COLUMN) < batch_id).select("export_file")

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Load the files of one micro-batch that no earlier batch handled."""
        new_lines = lines.join(self._done_before(batch_id), "export_file", "left_anti").persist()
        try:
            records, files = parse_landing(new_lines)
            write_batch(accepted(records), self.accepted_dir, batch_id)
            write_batch(rejects(records, files), self.quarantine_dir, batch_id)
            # Recorded last: a file counts as done only once its rows are written.
            write_batch(new_lines.select("export_file").distinct(), self.files_dir, batch_id)
        finally:
            new_lines.unpersist()

    def run(self, lines: DataFrame) -> None:
        """Process every landing file available now; resumes from the checkpoint."""
        run_until_caught_up(lines.writeStream.foreachBatch(self.process_batch), self.checkpoint)

    def accepted(self) -> DataFrame:
        return read_batches(self.spark, self.accepted_dir, ACCEPTED_SCHEMA).drop(BATCH_COLUMN)

    def quarantined(self) -> DataFrame:
        return read_batches(self.spark, self.quarantine_dir, QUARANTINE_SCHEMA).drop(BATCH_COLUMN)


def landing_ingest(spark: SparkSession, tables_dir: str) -> LandingIngest:
    root = state_dir(spark, "stream_export_ingest", table_path(tables_dir, "export_lines"))
    return LandingIngest(spark, root)


def run_stream_export_ingest(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records loaded from the landing files that have arrived so far."""
    ingest = landing_ingest(spark, tables_dir)
    ingest.run(table_stream(spark, tables_dir, "export_lines", max_files_per_trigger))
    return ingest.accepted()


def run_stream_export_quarantine(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rejected landing files and records of the files that have arrived so far."""
    ingest = landing_ingest(spark, tables_dir)
    ingest.run(table_stream(spark, tables_dir, "export_lines", max_files_per_trigger))
    return ingest.quarantined()

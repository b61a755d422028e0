"""Ingesting landing CSV files into export records, with a quarantine for rejects.

A file whose header does not name exactly the twelve export fields is
rejected whole; in the other files a record is rejected for an unterminated
quote, a wrong field count or a missing show id. Accepted records keep their
file order in ``record_no``.

Accepted records, rejects and the names of the files handled are three tables
that grow together. A file is loaded once, however often the job runs and
wherever an earlier run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import state_dir
from marquee.sources.batch_store import BatchStore
from marquee.sources.landing import (
    REJECT_BAD_HEADER,
    export_fields,
    header_status,
    parse_export_records,
    parse_landing_lines,
    record_reject_reason,
)
from marquee.sources.line_mode import parse_line_mode
from marquee.sources.tables import EXPORT_FIELDS, read_table, table_path

PARSED_COLUMNS = ("export_file", "record_no", "line_no", "n_fields", "unterminated", *EXPORT_FIELDS)

_FILE = T.StructField("export_file", T.StringType())
LANDING_TABLES = {
    "accepted": T.StructType([_FILE, T.StructField("record_no", T.LongType()), *[T.StructField(n, T.StringType()) for n in EXPORT_FIELDS]]),
    "quarantine": T.StructType(
        [_FILE, T.StructField("record_no", T.LongType()), T.StructField("line_no", T.LongType()), T.StructField("reason", T.StringType())]
    ),
    "files": T.StructType([_FILE, T.StructField("landed_at", T.TimestampNTZType())]),
}


def parse_landing(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with the twelve fields and header_ok, per-file header status), parsed once.

    Of a record whose quoted field never closes, which is always rejected, only the first line is read.
    """
    records, headers = parse_landing_lines(lines, open_text=False)
    files = header_status(lines.select("export_file").distinct(), headers)
    return export_fields(records, headers), files


def parsed_records(lines: DataFrame) -> DataFrame:
    """Every parsed record of every file, fields by header name."""
    return parse_export_records(lines).select(*PARSED_COLUMNS)


def run_export_parse_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landing lines into records, honouring quoted commas, quotes and newlines."""
    return parsed_records(read_table(spark, tables_dir, "export_lines"))


def rejects(records: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected files (reason bad_header) and rejected records of the other files."""
    bad_files = files.filter(~F.col("header_ok")).select(
        "export_file",
        F.lit(None).cast("long").alias("record_no"),
        F.lit(None).cast("long").alias("line_no"),
        F.lit(REJECT_BAD_HEADER).alias("reason"),
    )
    good = records.filter(F.col("header_ok"))
    bad_records = good.select("export_file", "record_no", "line_no", record_reject_reason(good).alias("reason"))
    return bad_files.unionByName(bad_records.filter(F.col("reason").isNotNull()))


def accepted(records: DataFrame) -> DataFrame:
    """Records of good files that pass every record rule: export_file, record_no, twelve fields."""
    ok = records.filter(F.col("header_ok") & record_reject_reason(records).isNull())
    return ok.select("export_file", "record_no", *EXPORT_FIELDS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected files (reason bad_header) and rejected records of the other files."""
    return rejects(*parse_landing(lines))


def accepted_records(lines: DataFrame) -> DataFrame:
    """Records of good files that pass every record rule: export_file, record_no, twelve fields."""
    return accepted(parse_landing(lines)[0])


def load_new_files(lines: DataFrame, store: BatchStore) -> str | None:
    """Load the landing files that the store doesn't have yet; returns the batch, or None if there are none.

    A file counts as a whole, so lines that are added to a loaded file later are not read.
    """
    new = lines.join(store.read("files").select("export_file"), "export_file", "left_anti")
    files = new.groupBy("export_file").agg(F.min("landed_at").alias("landed_at"))
    if files.isEmpty():
        return None
    records, headers = parse_landing(new)
    return store.add({"accepted": accepted(records), "quarantine": rejects(records, headers), "files": files})


def ingested(spark: SparkSession, tables_dir: str) -> BatchStore:
    """The store of the landing files under ``tables_dir``, with all of them loaded."""
    store = BatchStore(spark, state_dir(spark, "landing_ingest", table_path(tables_dir, "export_lines")), LANDING_TABLES)
    load_new_files(read_table(spark, tables_dir, "export_lines"), store)
    return store


def run_export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new landing files, then list the files and records that were rejected, with their reasons."""
    return ingested(spark, tables_dir).read("quarantine")


def run_export_ingest_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new landing files, then return all records that were accepted."""
    return ingested(spark, tables_dir).read("accepted")


def run_export_parse_line_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing records read one physical line each, fields typed by inference."""
    return parse_line_mode(read_table(spark, tables_dir, "export_lines"))

"""Streams over the catalog's Parquet tables, and running a stream until it has caught up."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marquee.sources.tables import SCHEMAS, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` read as a stream of its Parquet files, with its declared schema.

    A table stored as a folder of files streams every file landing in that
    folder; a table stored as one file streams that file (its folder, filtered
    to the name). ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    location = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_directory(spark, location):
        reader = reader.option("pathGlobFilter", posixpath.basename(location))
        location = posixpath.dirname(location)
    return reader.parquet(location)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as needed, then stop.

    Progress and state live under ``checkpoint``; running again resumes from
    there, so a stopped job neither loses nor repeats input.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")

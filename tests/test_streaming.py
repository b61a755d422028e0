"""Streaming jobs end equal to their batch counterparts, whatever the batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.catalog import first_director_catalog
from marquee.plans.ingest import accepted_records, quarantine
from marquee.plans.profiles import raw_type_counts
from marquee.sources.tables import read_table, table_path
from marquee.streaming import landing as stream_landing
from marquee.streaming import titles as stream_titles

from .conftest import rows_of


def _append_parts(df, path: str, parts) -> None:
    for cond in parts:
        df.filter(cond).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def titles(spark, odd_dir):
    return read_table(spark, odd_dir, "titles").cache()


def _stream_twice(spark, titles, run):
    """Deliver titles in rec_no order as four files: run after two, then after all four."""
    tables_dir = tempfile.mkdtemp(prefix="stream-tables-")
    path = table_path(tables_dir, "titles")
    bounds = titles.agg(F.percentile_approx("rec_no", [0.25, 0.5, 0.75])).first()[0]
    lo, mid, hi = bounds
    rec = F.col("rec_no")
    _append_parts(titles, path, [rec <= lo, (rec > lo) & (rec <= mid)])
    run(spark, tables_dir, max_files_per_trigger=1)
    _append_parts(titles, path, [(rec > mid) & (rec <= hi), rec > hi])
    return run(spark, tables_dir, max_files_per_trigger=1)


def test_stream_type_counts_equal_batch(spark, titles):
    got = _stream_twice(spark, titles, stream_titles.run_stream_raw_type_counts)
    assert rows_of(got) == rows_of(raw_type_counts(titles))


def test_stream_catalog_equals_batch(spark, titles):
    got = _stream_twice(spark, titles, stream_titles.run_stream_catalog_first_wins)
    assert rows_of(got) == rows_of(first_director_catalog(titles))


def test_stream_weeks_count_late_records(spark, titles):
    got = _stream_twice(spark, titles, stream_titles.run_stream_records_per_week)
    week = F.date_trunc("week", "modified_at").cast("timestamp_ntz")
    want = titles.groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("show_id").alias("n_ids")
    )
    assert rows_of(got.select("week_start", "n_rows", "n_ids")) == rows_of(want)


def test_weeks_start_on_monday(spark, titles):
    got = _stream_twice(spark, titles, stream_titles.run_stream_records_per_week)
    assert got.filter(F.dayofweek("week_start") != 2).count() == 0
    assert got.filter(F.date_format("week_start", "HH:mm:ss") != "00:00:00").count() == 0


def test_late_rows_dropped_never_overcount(spark, titles):
    got = _stream_twice(spark, titles, stream_titles.run_stream_late_rows_dropped)
    week = F.date_trunc("week", "modified_at").cast("timestamp_ntz")
    full = {r[0]: r[1] for r in titles.groupBy(week).count().collect()}
    for row in got.collect():
        assert row["week_end"] > row["week_start"]
        assert 0 < row["n_rows"] <= full[row["week_start"]]


def test_late_rows_dropped_keeps_everything_with_unbounded_lateness(spark, titles):
    def run(spark, tables_dir, max_files_per_trigger):
        return stream_titles.run_stream_late_rows_dropped(
            spark, tables_dir, max_files_per_trigger, lateness="36500 days"
        )

    got = _stream_twice(spark, titles, run)
    # Nothing is late within a century, and no week is final before the stream ends.
    assert got.count() == 0


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return read_table(spark, odd_dir, "export_lines").cache()


def _landing_in_files(spark, lines):
    """Landing lines as one Parquet file per landing file, in landed_at order."""
    tables_dir = tempfile.mkdtemp(prefix="stream-landing-")
    path = table_path(tables_dir, "export_lines")
    order = lines.groupBy("export_file").agg(F.min("landed_at").alias("t")).orderBy("t", "export_file").collect()
    names = [r["export_file"] for r in order]
    return tables_dir, path, names


def test_stream_ingest_equals_batch_and_skips_redelivered_files(spark, lines):
    tables_dir, path, names = _landing_in_files(spark, lines)
    half = len(names) // 2
    _append_parts(lines, path, [F.col("export_file") == n for n in names[:half]])
    stream_landing.run_stream_export_ingest(spark, tables_dir, max_files_per_trigger=2)
    # The rest arrives, and the first file is delivered a second time.
    _append_parts(lines, path, [F.col("export_file") == n for n in names[half:]] + [F.col("export_file") == names[0]])
    got = stream_landing.run_stream_export_ingest(spark, tables_dir, max_files_per_trigger=2)
    assert rows_of(got) == rows_of(accepted_records(lines))
    bad = stream_landing.landing_ingest(spark, tables_dir).quarantined()
    assert rows_of(bad) == rows_of(quarantine(lines))


def test_stream_ingest_restart_does_nothing_new(spark, lines):
    tables_dir, path, names = _landing_in_files(spark, lines)
    _append_parts(lines, path, [F.col("export_file") == n for n in names])
    first = rows_of(stream_landing.run_stream_export_ingest(spark, tables_dir))
    again = rows_of(stream_landing.run_stream_export_ingest(spark, tables_dir))
    assert first == again
    assert len(os.listdir(tables_dir)) == 1


def test_long_logs_are_merged(spark, tmp_path):
    from marquee.streaming.tables import current_rows, write_batch

    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    log, want = str(tmp_path / "log"), {}
    assert current_rows(spark, log, schema, ["name"]).count() == 0
    for batch in range(7):
        changes = {f"k{batch % 3}": batch, None: batch * 10}
        write_batch(spark.createDataFrame(list(changes.items()), schema), log, batch)
        want |= changes
        assert {r.name: r.n for r in current_rows(spark, log, schema, ["name"], merge_every=3).collect()} == want
    merged = list((tmp_path / "log_merged" / "rows").iterdir())
    assert len(merged) == 2

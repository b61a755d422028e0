"""Merges, upserts, diffs, reconciliation, audits and exports of the catalog tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.conftest import rows_of


def test_csv_export_keeps_whitespace_quotes_and_newlines(spark, tmp_path):
    from marquee.sources.csv import read_csv_export, write_csv_export
    from marquee.sources.tables import CATALOG_SCHEMA

    rows = [
        ("s1", "Movie", "  padded\t", 2001, "R", "90 min", "A, B", 'say "hi"\nnext line\r\nend', "Zoë", None),
        ("s2", None, "Ünïcode, comma", None, " lead", "trail ", None, "", "x", "Movie"),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    target = str(tmp_path / "export")
    write_csv_export(df, target)
    back = rows_of(read_csv_export(spark, target))
    expected = rows_of(df.withColumn("description", F.when(F.col("description") == "", None).otherwise(F.col("description"))))
    assert back == expected


def test_csv_export_quotes_only_where_needed(spark, tmp_path):
    from marquee.sources.csv import write_csv_export

    rows = [("s1", "  padded\t", None), ("s2", 'a "b", c', "plain"), ("s3", "two\nlines", "x y")]
    target = str(tmp_path / "raw_export")
    write_csv_export(spark.createDataFrame(rows, "id string, title string, note string").coalesce(1), target)
    (part,) = (tmp_path / "raw_export").glob("part-*")
    assert part.read_text() == 'id,title,note\ns1,"  padded\t",\ns2,"a ""b"", c",plain\ns3,"two\nlines",x y\n'

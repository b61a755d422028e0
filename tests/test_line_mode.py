"""Line-mode landing reads agree with Spark's own CSV reader on the same text."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from marquee.sources.line_mode import CORRUPT_COLUMN, parse_line_mode
from marquee.sources.tables import EXPORT_FIELDS, EXPORT_LINES_SCHEMA

HEADER = ",".join(EXPORT_FIELDS)

# Made-up landing file for the test, with quoted commas, doubled quotes, a
# blank line, an empty field, a short line and a line with one field too many.
LINES = [
    HEADER,
    's1,Movie,"Dune, Part Two",Denis V,,US,"May 1, 2024",2024,PG-13,166 min,Drama,"He said ""go"""',
    "",
    "s2,TV Show,Plain,,,FR,,1999,TV-MA,2 Seasons,Crime,quiet",
    "s3,Movie,Short line,only",
    "s4,Movie,Wide,a,b,c,d,2001,R,90 min,Drama,text,extra",
    "s5,Movie,  Padded  ,,,,,2010,,,,",
]


def _lines_df(spark, file_name="landing_a.csv"):
    stamp = dt.datetime(2025, 1, 6)
    rows = [(file_name, i + 1, line, stamp) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)


def test_types_are_inferred(spark):
    df = parse_line_mode(_lines_df(spark))
    types = dict(df.dtypes)
    assert types["release_year"] == "int"
    assert types["show_id"] == "string"
    assert types["date_added"] == "string"


def test_fields_match_spark_csv_reader(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="line-mode-"), "landing_a.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    want = (
        spark.read.option("header", True).option("inferSchema", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    got = parse_line_mode(_lines_df(spark))
    well_formed = got.filter(got[CORRUPT_COLUMN].isNull()).select(*EXPORT_FIELDS)
    ids = [r["show_id"] for r in well_formed.collect()]
    spark_rows = {r["show_id"]: tuple(r) for r in want.select(*EXPORT_FIELDS).collect() if r["show_id"] in ids}
    for row in well_formed.collect():
        assert tuple(row) == spark_rows[row["show_id"]]
    assert dict(want.dtypes)["release_year"] == dict(got.dtypes)["release_year"]


def test_malformed_lines_are_kept(spark):
    got = parse_line_mode(_lines_df(spark))
    bad = {r["show_id"]: r[CORRUPT_COLUMN] for r in got.filter(got[CORRUPT_COLUMN].isNotNull()).collect()}
    assert set(bad) == {"s3", "s4"}
    assert bad["s3"] == LINES[4]
    assert got.count() == 5


def test_header_found_per_file(spark):
    a = _lines_df(spark, "a.csv")
    b = _lines_df(spark, "b.csv")
    got = parse_line_mode(a.unionByName(b))
    assert got.filter(got.show_id == "show_id").count() == 0
    assert got.groupBy("export_file").count().count() == 2

"""JDBC jobs: validation before any write, and range scans that read every row once.

No database is available to the tests, so the range predicates are checked as
Spark filters over the same rows, and a refused export is shown to stop before
it opens a connection.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.audit import read_rules
from marquee.sources.jdbc import ValidationError, export_catalog, range_predicates
from marquee.sources.tables import read_table

from .conftest import rows_of


@pytest.mark.parametrize(
    "lower,upper,n",
    [(1900, 2030, 4), (2010, 2015, 7), (3000, 4000, 3), (-5, 5, 1), (2000, 2001, 9), (2020, 1990, 5)],
)
def test_ranges_cover_every_row_once(spark, odd_dir, lower, upper, n):
    shows = read_table(spark, odd_dir, "loaded_shows")
    preds = range_predicates("release_year", lower, upper, n)
    parts = [shows.filter(F.expr(p)) for p in preds]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert rows_of(union) == rows_of(shows)


def test_export_refuses_rows_that_fail_rules(spark, odd_dir):
    shows = read_table(spark, odd_dir, "loaded_shows")
    rules = read_rules(read_table(spark, odd_dir, "load_rules"), "catalog")
    repeated = shows.unionByName(shows.limit(1))
    # The URL is made up; a refused export must fail before connecting to it.
    with pytest.raises(ValidationError) as err:
        export_catalog(repeated, rules, "jdbc:none:nowhere", "catalog", {})
    assert err.value.failures

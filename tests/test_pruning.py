"""Jobs over the catalog read, send and hold only what they need."""

from __future__ import annotations

import re

import pytest

from marquee.plans import people, reports, search
from marquee.sources.tables import read_titles


@pytest.mark.parametrize("report", [reports.run_release_trend, reports.run_top_ratings, reports.run_type_distribution])
def test_report_does_not_read_descriptions(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas
    assert not any("description" in schema or "..." in schema for schema in schemas)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_people_are_paired_once(spark, small_dir):
    pairs = [x for x in _plan(people.run_people_profiles(spark, small_dir)).split("\n") if "Generate explode" in x and "partner" in x and "struct" not in x]
    assert len(pairs) == 1
    assert "> person" in pairs[0]


def test_words_are_counted_within_their_title(spark, small_dir):
    aggregates = re.findall(r"Aggregate \[(.*?)\]", _plan(search.search_index(read_titles(spark, small_dir))))
    assert aggregates
    assert not any("n_words" in keys for keys in aggregates)

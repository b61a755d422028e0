"""Catalog reports agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from marquee.plans import reports as R
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    ("type_distribution", R.run_type_distribution, R.TYPE_DISTRIBUTION_SQL),
    ("type_share_labels", R.run_type_share_labels, R.TYPE_SHARE_LABELS_SQL),
    ("director_title_counts", R.run_director_title_counts, R.DIRECTOR_TITLE_COUNTS_SQL),
    ("top_directors", R.run_top_directors, R.TOP_DIRECTORS_SQL),
    ("top_directors_per_type", R.run_top_directors_per_type, R.TOP_DIRECTORS_PER_TYPE_SQL),
    ("top_directors_all_credits", R.run_top_directors_all_credits, R.TOP_DIRECTORS_ALL_CREDITS_SQL),
    ("release_trend", R.run_release_trend, R.RELEASE_TREND_SQL),
    ("release_trend_by_type", R.run_release_trend_by_type, R.RELEASE_TREND_BY_TYPE_SQL),
    ("peak_release_year", R.run_peak_release_year, R.PEAK_RELEASE_YEAR_SQL),
    ("top_ratings", R.run_top_ratings, R.TOP_RATINGS_SQL),
    ("ratings_by_type", R.run_ratings_by_type, R.RATINGS_BY_TYPE_SQL),
    ("title_length_by_type", R.run_title_length_by_type, R.TITLE_LENGTH_BY_TYPE_SQL),
    ("duration_by_type", R.run_duration_by_type, R.DURATION_BY_TYPE_SQL),
    ("top_genres", R.run_top_genres, R.TOP_GENRES_SQL),
    ("catalog_analysis_report", R.run_catalog_analysis_report, R.CATALOG_ANALYSIS_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert rows_of(job(spark, root)) == sql_rows(duck(root), sql)

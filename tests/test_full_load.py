"""The full load's stages agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from marquee.plans import full_load as J
from tests.conftest import duck, made_up, rows_of, sql_rows

CASES = [
    ("null_token_normalize", J.run_null_token_normalize, J.NULL_TOKEN_NORMALIZE_SQL),
    ("release_year_coercion", J.run_release_year_coercion, J.RELEASE_YEAR_COERCION_SQL),
    ("shows_clean", J.run_shows_clean, J.SHOWS_CLEAN_SQL),
    ("shows_rejects", J.run_shows_rejects, J.SHOWS_REJECTS_SQL),
    ("director_items_exploded", J.run_director_items_exploded, J.DIRECTOR_ITEMS_EXPLODED_SQL),
    ("director_credits", J.run_director_credits, J.DIRECTOR_CREDITS_SQL),
    ("shows_with_directors", J.run_shows_with_directors, J.SHOWS_WITH_DIRECTORS_SQL),
    ("catalog_first_director", J.run_catalog_first_director, J.CATALOG_FIRST_DIRECTOR_SQL),
    ("stage_metrics", J.run_stage_metrics, J.STAGE_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert rows_of(job(spark, root)) == sql_rows(duck(root), sql)


def test_catalog_rows_written_by_hand(spark):
    """Made-up records with the usual dirt, and the catalog rows that they must give."""
    records = [
        {"show_id": "s1", "title": "NA", "release_year": "2001", "director": " Ana Ruiz ,Bo Li"},
        {"show_id": "s1", "title": " Padded ", "release_year": " 2015 ", "rating": "NaN", "listed_in": "Drama", "director": "Cy Ek"},
        {"show_id": "s1", "title": "Later", "release_year": "2016"},
        {"show_id": "s1 ", "title": "Other id", "release_year": "2010.9", "type": "null", "director": ",Bo Li"},
        {"show_id": "s2", "title": "Too old", "release_year": "1900"},
        {"show_id": "s3", "title": "Not a year", "release_year": "2019d"},
        {"show_id": "s4", "title": "Just after", "release_year": "1900.5", "duration": "", "rating": "84 min"},
        {"show_id": "None", "title": "No id", "release_year": "2001"},
        {"show_id": "s5", "title": "na", "release_year": "+2001.", "director": "N/A"},
    ]
    assert rows_of(J.build_catalog(made_up(spark, *records))) == sorted(
        [
            ("s1", "Movie", " Padded ", 2015, "Not Rated", None, "Drama", None, "Ana Ruiz", "Movie"),
            ("s1 ", None, "Other id", 2010, "Not Rated", None, "Unknown", None, "Unknown Director", None),
            ("s4", "Movie", "Just after", 1900, "84 min", None, "Unknown", None, "Unknown Director", None),
            ("s5", "Movie", "na", 2001, "Not Rated", None, "Unknown", None, "Unknown Director", None),
        ],
        key=repr,
    )

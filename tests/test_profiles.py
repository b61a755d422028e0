"""Raw-export profiles and the light load agree with independent SQL."""

from __future__ import annotations

import pytest

from marquee.plans import light_load as L
from marquee.plans import profiles as P
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    ("raw_profile", P.run_raw_profile, P.RAW_PROFILE_SQL),
    ("raw_type_counts", P.run_raw_type_counts, P.RAW_TYPE_COUNTS_SQL),
    ("avg_title_length", P.run_avg_title_length, P.AVG_TITLE_LENGTH_SQL),
    ("top_countries", P.run_top_countries, P.TOP_COUNTRIES_SQL),
    ("top_cast_members", P.run_top_cast_members, P.TOP_CAST_MEMBERS_SQL),
    ("duplicate_show_ids", P.run_duplicate_show_ids, P.DUPLICATE_SHOW_IDS_SQL),
    ("titles_dedup_exact", P.run_titles_dedup_exact, P.TITLES_DEDUP_EXACT_SQL),
    ("column_null_profile", P.run_column_null_profile, P.COLUMN_NULL_PROFILE_SQL),
    ("export_profile_by_file", P.run_export_profile_by_file, P.EXPORT_PROFILE_BY_FILE_SQL),
    ("clean_light", L.run_clean_light, L.CLEAN_LIGHT_SQL),
    ("type_summary_report", L.run_type_summary_report, L.TYPE_SUMMARY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert rows_of(job(spark, root)) == sql_rows(duck(root), sql)


def test_light_catalog_matches_sql(spark, odd_dir):
    from marquee.sources.tables import read_titles

    got = rows_of(L.light_catalog(read_titles(spark, odd_dir)))
    assert got == sql_rows(duck(odd_dir), L.LIGHT_CATALOG_SQL)

"""Approximate counts stay inside their error bounds; graph jobs match brute force."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators.approx import approx_top_k, heavy_hitter_counts
from marquee.operators.graph import connected_components
from marquee.plans import directors as D
from marquee.plans import estimates as A
from marquee.plans.full_load import CATALOG_FIRST_DIRECTOR_SQL, DIRECTOR_CREDITS_SQL
from tests.conftest import duck, rows_of, sql_rows


@pytest.fixture(params=["sf", "odd"])
def root(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_approx_distinct_directors(spark, root):
    exact = duck(root).execute(f"SELECT count(DISTINCT director_name) FROM ({DIRECTOR_CREDITS_SQL})").fetchone()[0]
    est = A.run_approx_distinct_directors(spark, root).collect()[0].n_directors_est
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_ids_by_file(spark, root):
    exact = dict(
        (f, (n, d))
        for f, n, d in duck(root).execute(
            "SELECT export_file, count(*), count(DISTINCT show_id) FROM titles GROUP BY 1"
        ).fetchall()
    )
    got = {r.export_file: (r.n_rows, r.n_ids_est) for r in A.run_approx_distinct_ids_by_file(spark, root).collect()}
    assert set(got) == set(exact)
    for f, (n, d) in exact.items():
        assert got[f][0] == n
        assert abs(got[f][1] - d) <= 0.05 * d


def test_approx_title_length_quantiles(spark, root):
    lengths = sorted(r[0] for r in duck(root).execute("SELECT length(title) FROM titles WHERE title IS NOT NULL").fetchall())
    n = len(lengths)
    rows = A.run_approx_title_length_quantiles(spark, root).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        lo = lengths.index(r.chars_est)  # rank counting ties as low as possible
        hi = n - lengths[::-1].index(r.chars_est)  # and as high as possible
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_approx_top_directors_bounds(spark, root):
    counts = Counter(
        r[0]
        for r in duck(root).execute(
            f"SELECT director_name FROM ({CATALOG_FIRST_DIRECTOR_SQL}) WHERE director_name <> 'Unknown Director'"
        ).fetchall()
    )
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[:10][-1]
    rows = A.run_approx_top_directors(spark, root).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert abs(r.n_titles_est - counts[r.director_name]) <= 0.001 * n
    must = {name for name, c in counts.items() if c > tenth + 0.002 * n}
    assert must <= {r.director_name for r in rows}


def test_heavy_hitters_on_skewed_input(spark):
    # One value holds a third of the rows; the rest are spread thin.
    values = ["hot"] * 3000 + [f"v{i % 2500}" for i in range(6000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(7)
    est = {r.name: r.n_est for r in heavy_hitter_counts(df, "name", counters=50).collect()}
    exact = Counter(v for v in values if v is not None)
    total = sum(exact.values())
    for name, e in est.items():
        assert exact[name] - total / 51 <= e <= exact[name]
    assert est["hot"] >= 3000 - total / 51
    top = approx_top_k(df, "name", 1, counters=50).collect()
    assert top[0].name == "hot"


def test_director_pairs(spark, root):
    assert rows_of(D.run_director_pairs(spark, root)) == sql_rows(duck(root), D.DIRECTOR_PAIRS_SQL)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_collaboration_groups_match_union_find(spark, root):
    names = D.credited_names(D.read_titles(spark, root)).collect()
    by_id = {}
    for r in names:
        by_id.setdefault(r.show_id, []).append(r.director_name)
    edges = [(a, b) for group in by_id.values() for a in group for b in group if a < b]
    expected = _union_find({r.director_name for r in names}, edges)
    got = {r.director_name: (r.group_id, r.group_size) for r in D.run_director_collaboration_groups(spark, root).collect()}
    assert got == expected


def test_components_on_chain_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefgz"], "node string")
    edges = spark.createDataFrame(
        [("g", "f"), ("f", "e"), ("e", "d"), ("d", "c"), ("b", "a"), ("c", "c"), ("a", "b")], "src string, dst string"
    )
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c", "f": "c", "g": "c", "z": "z"}

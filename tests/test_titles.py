"""Histories, growth, repeated and similar titles, people and words of the catalog."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from marquee.plans import genres, history, light_load, names, people, profiles, reports, search
from marquee.sources.tables import LIGHT_SCHEMA, read_table, read_titles
from tests.conftest import made_up, rows_of
from tests.test_landing import TOKENS


def test_late_records_take_their_place_in_history(spark):
    titles = made_up(
        spark,
        {"show_id": "s1", "title": "First", "modified_at": datetime(2026, 1, 1)},
        {"show_id": "s1", "title": "Third", "modified_at": datetime(2026, 1, 20)},
        {"show_id": "s1", "title": "Second", "modified_at": datetime(2026, 1, 10)},
        {"show_id": "s1", "title": "First", "modified_at": datetime(2026, 1, 5)},
        {"show_id": "s1", "title": "First", "modified_at": datetime(2026, 1, 30)},
        {"show_id": "s1", "title": "Replaced", "modified_at": datetime(2026, 2, 1)},
        {"show_id": "s1", "title": "First", "modified_at": datetime(2026, 2, 1)},
        {"show_id": "NA", "title": "No id"},
    )
    got = history.title_history(titles).orderBy("version_no").select("title", "valid_from", "valid_to", "is_current").collect()
    days = [(r.title, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in got]
    assert days == [("First", 1, 10, False), ("Second", 10, 20, False), ("Third", 20, 30, False), ("First", 30, None, True)]


def test_dates_added(spark):
    texts = {"July 4, 2013": "2013-07-04", " july 04, 2013\t": "2013-07-04", "2013-07-04": "2013-07-04", "2013-7-4": None, "Jul 4, 2013": None, "February 30, 2013": None, "2013-02-30": None, "July  4, 2013": None, "": None, None: None}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.day and str(r.day) for r in frame.select("text", reports.date_added(F.col("text")).alias("day")).collect()}
    assert got == texts


def test_a_word_has_one_file_of_the_index(spark, small_dir):
    index = search.run_catalog_search_index(spark, small_dir).select("word", F.input_file_name().alias("file"))
    files = index.groupBy("word").agg(F.count_distinct("file").alias("n"))
    assert files.agg(F.max("n")).first()[0] == 1
    assert index.select("file").distinct().count() > 50


def test_refused_light_load_keeps_the_old_table(spark, small_dir, monkeypatch):
    strict = read_table(spark, small_dir, "load_rules").withColumn("max_chars", F.lit(1))
    old = spark.createDataFrame([("s1", "Old", None, None, None, None)], LIGHT_SCHEMA)
    monkeypatch.setattr(light_load, "read_table", lambda spark, root, name: strict if name == "load_rules" else old)
    (row,) = light_load.weekly_light_refresh(spark, small_dir, "light").collect()
    assert (row.total, [tuple(t) for t in row.by_type]) == (1, [("Old", 1)])


def test_null_profile_of_an_empty_table(spark, small_dir):
    got = profiles.column_null_profile(read_titles(spark, small_dir).limit(0), ("type", "title")).collect()
    assert sorted(map(tuple, got)) == [("title", 0, 0, 0, 0, 0), ("type", 0, 0, 0, 0, 0)]


def edits(a: str, b: str) -> int | None:
    """0 for equal texts, 1 for texts one edit apart, else None."""
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return 1 if len(b) - len(a) < 2 and a[start + (len(a) == len(b)) :] == b[start + 1 :] else None


def test_name_variants(spark, small_dir):
    made = ["Zoé  Diaz-Orr", "zoe diaz orr", "Zoe Diaz-Or", "Zoë Dias-Orr", "Al", "Bl", "All", "L", "--", "!", "aab", "ab", "ＡＢ1"]
    titles = read_titles(spark, small_dir).unionByName(made_up(spark, *[{"show_id": s, "director": f"{n}, {n}", "cast": n} for n in made for s in ("m1", "m2", None)]))
    users = defaultdict(set)
    for r in titles.collect():
        for text in (r.director, r.cast):
            for name in [] if text is None or text in TOKENS else [x.strip() for x in text.split(",") if x.strip()]:
                users[name] |= set() if r.show_id is None or r.show_id in TOKENS else {r.show_id}
    plain = {n: names.plain_form(n) for n in users}
    order = sorted((n for n in users if plain[n]), key=str.encode)
    want = [(a, b, e, len(users[a]), len(users[b])) for i, a in enumerate(order) for b in order[i + 1 :] if (e := edits(plain[a], plain[b])) is not None]
    assert plain["Zoé  Diaz-Orr"] == "zoediazorr" and len(want) > 8
    assert rows_of(names.name_variants(titles)) == sorted(want, key=repr)


def test_genre_suggestions(spark):
    """Made-up titles: a word that goes with one genre decides; without such a word, the usual genre does."""
    common = [f"word{i}" for i in range(30)]
    records = []
    for i in range(1500):
        text = " ".join(common[(i * k) % 30] for k in (1, 7, 11))
        genre = "Drama" if i % 3 else f"Genre {i % 7}"
        if i % 5 == 0:
            text, genre = f"{text} Zirkon", "Rare"
        records.append({"show_id": f"s{i}", "title": "T", "description": text, "listed_in": None if i % 50 == 1 else genre, "modified_at": datetime(2026, 1, 1)})
    got = {r.show_id: r for r in genres.genre_suggestions(made_up(spark, *records)).collect()}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {s for s, r in got.items() if not r.is_test} == {f"s{i}" for i in range(1, 1500, 50)}
    rare = [r for s, r in got.items() if r.is_test and int(s[1:]) % 5 == 0]
    assert len(rare) > 10 and all(r.genre == "Rare" and r.score > 0.9 for r in rare)
    empty = genres.genre_suggestions(made_up(spark, {"show_id": "s1", "title": "T"})).collect()
    assert [tuple(r) for r in empty] == [("s1", False, None, None)]

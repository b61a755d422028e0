"""Choosing training examples: hard negatives, importance resampling and quality scores."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import hard_negatives, importance, word_vectors
from marquee.llm.cluster import numbered

VECTORS = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors made up for the test: groups of similar ones, ties, short, null and non-finite ones."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, [float(x) for x in (centres[i % 6] + draw.normal(size=8) * 0.6) * (1 + i % 3)], i // 6 % 4, None) for i in range(300)]
    rows += [(300 + i, rows[i][1], 3, None) for i in range(40)]
    rows += [(350, [0.0] * 8, 1, None), (360, [1.0, 2.0], 1, None), (370, [], 1, None), (380, None, 1, None), (390, rows[0][1], None, None)]
    rows += [(400, [float("nan")] * 8, 1, None), (410, [float("inf")] * 8, 1, None), (420, [None] * 8, 1, None), (None, rows[1][1], 1, None), rows[10], rows[10]]
    return spark.createDataFrame(rows, VECTORS)


def brute_force_negatives(rows) -> list[tuple]:
    items = {}
    for r in rows:
        if None not in (r.vec_id, r.embedding, r.label) and all(x is not None and math.isfinite(x) for x in r.embedding):
            items[r.vec_id] = (r.label, [math.floor(256 * x) for x in r.embedding])
    out = []
    for a in [i for i in items if i % 10 == 0]:
        scores = {i: sum(x * y for x, y in zip(items[a][1], code, strict=False)) for i, (_, code) in items.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and items[i][0] == items[a][0]][:5]:
            near = [i for i in order if items[i][0] != items[a][0] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, k + 1, n, scores[p], scores[n]) for k, n in enumerate(near[:3])]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives(vectors, monkeypatch, small):
    if small:
        monkeypatch.setattr(hard_negatives, "PART_ROWS", 50)
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    got = sorted(map(tuple, hard_negatives.mine(vectors, "id % 10 = 0").collect()))
    assert got == brute_force_negatives(vectors.collect())
    assert hard_negatives.mine(vectors.limit(0), "id % 10 = 0").count() == 0


def test_ranges_exclude_only_vectors_below_the_score():
    draw = np.random.default_rng(1)
    rows = np.floor(draw.normal(size=(3000, 6)) * 100).astype(np.int64)
    scores = hard_negatives.inner_products(rows[:50], rows)
    least = np.sort(scores, axis=1)[:, -5]
    kept = 0
    for bucket in hard_negatives.length_buckets(rows):
        able = hard_negatives.candidates(bucket, rows[:50], least)
        assert not (~able & (scores[:, bucket.rows] >= least[:, None])).any()
        kept += able.sum()
    assert kept < scores.size / 4


def test_inner_products_of_large_numbers_are_exact():
    one = np.array([[1 << 30, 1]], np.int64)
    assert hard_negatives.inner_products(one, one).tolist() == [[(1 << 60) + 1]]


@pytest.fixture(scope="module")
def collections(spark):
    """Documents and target texts made up for the test, odd ones among them."""
    draw = random.Random(2)
    words = [f"Word{i}" for i in range(80)] + ["Ünï", "x" * 100, "y" * 70]
    rows = [(i, " ".join(draw.choices(words, range(1, len(words) + 1), k=draw.randint(0, 60))), "clash") for i in range(400)]
    rows += [(500 + i, rows[7][1], None) for i in range(20)] + [(600, None, None), (601, "", None), (602, "one two", None), (603, "a-b " * 30000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, importance string")
    return docs, spark.createDataFrame([(" ".join(words[:20]),), (None,)], "text string")


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(collections, longest):
    docs, target = collections
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    texts = {r.doc_id: buckets(r.text) for r in docs.collect()}
    source = Counter(b for _, found in texts.values() for b in found)
    wanted = Counter(b for r in target.collect() for b in buckets(r.text)[1])
    s, t = source.total() + 10000, wanted.total() + 10000
    want = {}
    for key, (n_words, found) in texts.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        want[key] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k, r in want.items() if r[0] >= 20), key=lambda k: (-want[k][3], k))
    for rank, key in enumerate(able[: len(able) * 10 // 100], 1):
        want[key][4] = rank
    got = importance.resample(docs, target, longest=longest).collect()
    assert sorted(map(tuple, got)) == sorted((k, *r[1:]) for k, r in want.items())
    assert importance.resample(docs.limit(0), target).count() == 0


def test_cutoff_is_exact_whatever_the_sketch_says(spark, monkeypatch):
    scores = spark.range(3000).select((F.col("id") * 7919 % 3001 % 40).alias("score"), F.col("id").alias("doc_id"))
    order = sorted(((r.score, r.doc_id) for r in scores.collect()), key=lambda r: (-r[0], r[1]))
    monkeypatch.setattr(importance, "ACCURACY", 20)
    for wanted in (1, 50, 299, 3000):
        assert importance.find_cutoff(scores, "score", "doc_id", wanted) == order[wanted - 1]
    assert importance.find_cutoff(scores, "score", "doc_id", 0) is None


def test_numbered_counts_through_all_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("value"), F.lit(1).alias("part"))
    got = numbered(rows, [F.desc("value")], "rank").select("rank", "value").orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 5001))
    assert [r.value for r in got] == sorted((r.value for r in got), reverse=True)


def test_quality_scores(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(300)]

    def text(good):
        found = draw.choices(words, k=draw.randint(15, 80))
        return " ".join(found) if good else " ".join(w + "%%" for w in found) if draw.random() < 0.5 else " ".join([found[0]] * 40)

    quality = [int(draw.random() < 0.8) for _ in range(600)]
    rows = [(i, text(q), 0.5) for i, q in enumerate(quality)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None), (902, " \n", None), (903, rows[0][1] + " " + "long " * 50000, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality) if i % 3] + [(900, 0), (999, 1), (5, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in word_vectors.score_texts(docs, labels).collect()}
    assert len(scored) == 604 and all(0 <= s <= 1 for s in scored.values())
    assert scored[900] == scored[901] == scored[902]
    unseen = [i for i in range(600) if i % 3 == 0]
    assert sum((scored[i] >= 0.7) == quality[i] for i in unseen) >= 0.97 * len(unseen)
    again = {r.doc_id: r.score for r in word_vectors.score_texts(docs.repartition(7), labels).collect()}
    assert again == pytest.approx(scored, abs=1e-6)
    assert {r.score for r in word_vectors.score_texts(docs, labels.limit(0)).collect()} == {0.5}
    assert word_vectors.score_texts(docs.limit(0), labels).count() == 0

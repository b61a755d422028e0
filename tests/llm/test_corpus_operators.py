"""Operators over whole collections against plain versions on small, odd tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm import decontaminate, language_model, licenses, line_templates, quality, recurrent, repeats, similar_sets, web_archive

WORDS = [f"w{i}" for i in range(400)]


def sentence(draw: random.Random, size: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(size))


def prose(draw: random.Random, size: int) -> str:
    """A sentence without digits, made up for the test."""
    return sentence(draw, size).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.fixture(scope="module")
def docs(spark):
    """Random documents made up for these tests: copies, edits, odd and missing texts and ids."""
    draw = random.Random(5)
    rows = [(i, sentence(draw, draw.randint(5, 120))) for i in range(60)]
    base = sentence(draw, 100).split()
    for i in range(60, 90):
        edited = list(base)
        for _ in range(draw.randint(0, 4)):
            edited[draw.randrange(100)] = draw.choice(WORDS)
        rows.append((i, " ".join(edited)))
    rows += [(90, None), (91, ""), (92, " \n"), (93, "two words"), (94, "TWO words"), (95, rows[0][1]), (95, rows[0][1]), (None, rows[1][1]), (96, "x" * 450), (97, "é " * 300)]
    return spark.createDataFrame([(i, t, "en", None, "clash") for i, t in rows], "doc_id long, text string, lang string, source string, n_words string")


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_groups(docs, width, percent):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text, width) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in group}
    want = [(r.doc_id, len(s), lowest[g]) for r, s, g in zip(rows, sets, group, strict=True)]
    got = similar_sets.similar_groups(docs, width=width, percent=percent).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    kept = similar_sets.keep_one_each(docs, width=width, percent=percent)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + sum(not s for s in sets)


def test_lists_larger_than_a_block_are_compared(docs, monkeypatch):
    want = sorted(map(tuple, similar_sets.similar_groups(docs).collect()), key=str)
    monkeypatch.setattr(similar_sets, "GROUP_SHINGLES", 0)
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 4)
    assert sorted(map(tuple, similar_sets.similar_groups(docs).collect()), key=str) == want


def test_repeats(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    seen = Counter(text[i : i + 200] for _, text in rows for i in range(len(text) - 199))
    want = []
    for doc_id, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int(np.count_nonzero(gone[:-1] & ~gone[1:]))
        want.append((doc_id, len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone[:-1], strict=True) if not g)))
    got = [(*tuple(r)[:4], bytes(r.kept)) for r in repeats.without_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_contamination(spark, docs):
    first = docs.filter("doc_id = 60").first().text.split()
    items = [(1, " ".join(first[5:30]).upper()), (10, "Two, words!"), (2, None), (None, " ".join(first[40:52])), (3, "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = (text or "").lower().replace(",", "").replace("!", "").split()
        for i in range(max(len(words) - 10, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    want = []
    for row in docs.collect():
        words, hit, found = (row.text or "").lower().split(), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        names = sorted(str(x) for x in found if x is not None)
        want.append((row.doc_id, len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, decontaminate.contamination(docs, benchmark).collect()), key=str) == sorted(want, key=str)
    clean = decontaminate.keep_untested(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert decontaminate.contamination(clean, benchmark).filter("contaminated").count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0


def test_quality_keeps_ordinary_documents(spark, docs):
    got = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    assert not got[90].kept and got[90].n_words == 0
    assert got[97].base_failed and got[97].n_repeat_words == 300
    ordinary = [r for r in got.values() if not r.base_failed and r.doc_id is not None and r.doc_id < 90]
    assert ordinary and all(r.kept for r in ordinary)
    noisy = docs.unionByName(docs.filter("doc_id = 60").selectExpr("200L as doc_id", "replace(text, ' ', '### ') as text", "lang", "source", "n_words"))
    assert not {r.doc_id: r for r in quality.quality_report(noisy).collect()}[200].kept
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_recurring_lines(spark):
    draw = random.Random(3)
    rows = [(i, f"{sentence(draw, 40)}\nPage {i} of our site, see all terms\n{sentence(draw, 30)}") for i in range(8)]
    rows += [(20, None), (21, "Page 7 of our site, see all terms"), (22, "")]
    cut = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), counts="lines").collect()}
    assert all(cut[i].text == "\n".join(rows[i][1].split("\n")[::2]) and tuple(cut[i].lines) == (3, 1) for i in range(8))
    assert (cut[20].text, cut[21].text, cut[22].text) == (None, "", "")


def test_recurring_lines_go_from_short_texts_but_not_from_copies(spark):
    draw = random.Random(4)
    menu = prose(draw, 12)
    rows = [(i, f"{menu}\n{prose(draw, 40 if i else 5)}") for i in range(8)]
    copied = [prose(draw, 20) for _ in range(8)]
    for i in range(10, 20):
        rows.append((i, "\n".join([*copied[: i % 8], prose(draw, 20), *copied[i % 8 + 1 :]])))
    cut = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut == {i: text.split("\n")[1] if i < 10 else text for i, text in rows}


def test_lines_that_only_start_alike_stay(spark):
    draw = random.Random(7)
    start, end = prose(draw, 6), prose(draw, 7)
    rows = [(i, f"{start} {prose(draw, 10)}\n{prose(draw, 30)}\n{start} {prose(draw, 2)} {end}") for i in range(8)]
    cut = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut == {i: "\n".join(text.split("\n")[:2]) + "\n" for i, text in rows}


def test_long_lines_stay_once(spark):
    draw = random.Random(6)
    passage = prose(draw, 60)
    rows = [(i, f"{prose(draw, 30)}\n{passage}\n{prose(draw, 70)}\n{passage}") for i in range(2)]
    cut = [r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert "\n".join(cut).split("\n").count(passage) == 1
    assert all(line in "\n".join(cut) for _, text in rows for line in text.split("\n"))


def test_every_paragraph_of_a_notice_names_its_license(spark):
    parts = [(label, text) for label, paragraphs in licenses.NOTICES.items() for text in paragraphs]
    rows = [(i, f"Some words before. {text.upper()}. And some after.") for i, (_, text) in enumerate(parts)]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(paragraphs) > 1 for paragraphs in licenses.NOTICES.values())
    assert got == {i: label for i, (label, _) in enumerate(parts)}


def test_archives_round_trip(spark):
    page = "é" * 60 + "\r\n\r\nWARC/1.1\r\n"
    rows = [(5, "http://a.b/\r\nX: y", page), (2, None, page), (None, "u", page), (3, "http://[bad", None), (4, "", "\n"), (4, "", "\n")]
    got = web_archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    digest = {h: hashlib.sha256((h or "").encode()).hexdigest() for _, _, h in rows}
    want = [(i, len((h or "").encode()), digest[h], "revisit" if h == page and i != 2 else "response", 2 if h == page and i != 2 else None) for i, _, h in rows]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    keys = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0) for r in got]
    assert keys == sorted(keys)


def test_recurrent_model_learns_order():
    symbols = np.tile(np.array([5, 6, 7, 8, recurrent.END]), 8000)
    start = recurrent.initial_weights(np.bincount(symbols, minlength=recurrent.SYMBOLS))
    sizes = np.array([5, 5])
    before, after = (recurrent.log_likelihoods(w, symbols[:10], sizes).sum() for w in (start, recurrent.train(start, symbols)))
    assert after > before / 2


def test_gradients_of_the_recurrent_model():
    draw = np.random.default_rng(1)
    # Many targets of the first class, which is worked on alone, and few of the others.
    symbols = np.where(draw.random((9, 16)) < 0.6, draw.integers(0, 9, (9, 16)), draw.integers(0, recurrent.SYMBOLS, (9, 16)))
    weights = recurrent.initial_weights(np.ones(recurrent.SYMBOLS))
    symbols[0] = recurrent.END
    symbols[1:-1][symbols[1:-1] == recurrent.END] = 1
    found = {name: np.zeros_like(x) for name, x in weights.items()}
    recurrent._gradients(weights, found, symbols, np.zeros((recurrent.HIDDEN, 16), np.float32))

    def loss(moved):
        states = recurrent._windows(moved, symbols[1:].T.ravel(), np.arange(16) * 8, np.full(16, 8))
        return -sum(recurrent._target_logs(moved, hidden, target).sum() for hidden, target, _ in states) / 128

    for name, gradient in found.items():
        step = gradient / np.linalg.norm(gradient) * np.float32(0.05)
        ahead, back = (loss(weights | {name: weights[name] + way * step}) for way in (1, -1))
        assert abs((ahead - back) / 0.1 / np.linalg.norm(gradient) - 1) < 0.02, name


def test_all_tokens_are_trained_on(monkeypatch):
    seen = []
    monkeypatch.setattr(recurrent, "train", lambda weights, symbols: seen.append(symbols) or weights)
    parts = [np.full(300_000, i) for i in range(20)]
    assert language_model.train_on_all({}, iter(parts)) == ({}, 6_000_000)
    assert np.array_equal(np.concatenate(seen), np.concatenate(parts)) and max(map(len, seen)) < 1_000_000


def test_scores(docs):
    rows = language_model.score_documents(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.n_tokens == 1 for r in rows if r.doc_id in (90, 91, 92))
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert language_model.score_documents(docs.limit(0)).count() == 0

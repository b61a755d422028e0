"""Every operator on the same odd tables, the counts that can be stated plainly, and the whole pipeline."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from marquee.llm import decontaminate, importance, language_model, licenses, line_templates, quality, repeats, similar_sets, token_counts, web_archive, word_pieces, word_vectors

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
CLASHES = ("text_key", "doc_key", "judged_text", "recurring", "line_counts", "limits_lang", "limits", "kept", "counts", "word", "bits", "importance", "tokens", "component")


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labelled(docs):
    return word_vectors.score_texts(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))


OPERATORS = {
    "encode": lambda docs: word_pieces.encode(docs, vocabulary(word_pieces.VOCABULARY), tokens="ids"),
    "round trip": lambda docs: word_pieces.round_trip(docs, vocabulary(word_pieces.VOCABULARY)),
    "token counts": lambda docs: token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"), 512),
    "language model": language_model.score_documents,
    "quality report": quality.quality_report,
    "archives": lambda docs: web_archive.archive_pages(docs, "doc_id", "lang", "text"),
    "contamination": lambda docs: decontaminate.contamination(docs, docs.selectExpr("doc_id item_id", "text").limit(3)),
    "repeats": repeats.without_repeats,
    "similar sets": similar_sets.similar_groups,
    "recurring lines": line_templates.drop_recurring_lines,
    "licenses": licenses.scan_licenses,
    "resampling": lambda docs: importance.resample(docs, docs.limit(3)),
    "quality scores": labelled,
}
FILTERS = {
    "good ones": quality.keep_good,
    "one of each group": similar_sets.keep_one_each,
    "without test passages": lambda docs: decontaminate.keep_untested(docs, docs.selectExpr("doc_id item_id", "text").limit(3)),
}


@pytest.fixture(scope="module")
def odd(spark):
    """Documents made up for the test, with columns named like the operators' own."""
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghijkl", k=draw.randint(2, 8))) for _ in range(500)] + ["Été", "MIT", "License", "a#b|"]

    def text(size):
        return "\n".join(" ".join(draw.choices(words, k=12)) for _ in range(size))

    texts = [text(draw.randint(1, 8)) for _ in range(40)]
    texts += [texts[0]] * 30 + [None, None, "", " \n\t", "one", "mit license MIT  License apache license", "x" * 100_000, text(40_000), "퟿￿ \U0001f600 \x00 \x85"]
    rows = [(i, t, (None, "en", "de")[i % 3], (None, "a")[i % 2], *["clash"] * len(CLASHES)) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, *rows[6][1:])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHES))


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(odd, name):
    result = OPERATORS[name](odd)
    key = "page_id" if "page_id" in result.columns else "doc_id"
    assert Counter(r[0] for r in result.select(key).collect()) == Counter(r.doc_id for r in odd.select("doc_id").collect())
    assert OPERATORS[name](odd.limit(0)).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_whole_rows(odd, name):
    kept = FILTERS[name](odd)
    assert kept.columns == odd.columns
    assert 0 < kept.count() <= odd.count()
    assert FILTERS[name](odd.limit(0)).collect() == []


def test_quality_counts(odd):
    want = []
    for r in odd.select("doc_id", "text").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered.update(range(i, i + 8))
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        want.append((r.doc_id, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed))
    got = [tuple(r)[:7] for r in quality.quality_report(odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_license_phrases(odd):
    want = []
    for r in odd.select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").translate(FOLD))
        places = [(i, i + len(p.split()) - 1, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        want.append((r.doc_id, len(words), len(places), ",".join(sorted({p[2] for p in places}))))
    got = licenses.scan_licenses(odd).select("doc_id", "n_words", "n_base", "base_labels").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_word_count_scores(odd):
    texts = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(FOLD)) + [None]) for r in odd.select("doc_id", "text").collect()]
    held = [zlib.crc32(str("" if i is None else i).encode()) % 5 == 1 for i, _ in texts]
    counts = Counter(w for (_, words), h in zip(texts, held, strict=True) if not h for w in words)
    total = counts.total()
    want = {}
    for (i, words), h in zip(texts, held, strict=True):
        score = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        want[i] = (h, len(words), sum(w in counts for w in words), total, pytest.approx(score))
    for r in language_model.score_documents(odd).collect():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) == want[r.doc_id]


def test_model_learns_whatever_the_partitions(spark):
    """Texts made up of fixed sequences, which word counts alone can't foresee."""
    draw = random.Random(1)
    phrases = [[f"{a}{b}" for b in "abcdef"] for a in "ghijklmnop"]
    rows = [(i, " ".join(w for _ in range(25) for w in draw.choice(phrases))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 300):
        scored = [r for r in language_model.score_documents(docs.repartition(parts)).collect() if r.held_out]
        assert sum(r.score for r in scored) > 0.9 * sum(r.base_score for r in scored)


def test_pipeline(spark, tmp_path):
    """Documents made up for the test: clean ones, junk, near-copies, shared lines and a test passage."""
    vocabulary(word_pieces.VOCABULARY)
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(900)]

    def line(size):
        return " ".join(draw.choices(words, k=size))

    menu, passage = line(9), line(14)
    clean = {i: f"{line(40)}\n{line(45)}" for i in range(120)}
    docs = dict(clean)
    docs |= {200 + i: f"{menu}\n{line(50)}" for i in range(10)}
    docs |= {300 + i: " ".join([*clean[7].split(" ")[:-1], f"end{i}"]) for i in range(6)}
    docs |= {400: " ".join(f"{w}###" for w in line(60).split()), 401: "short", 402: None, 500: f"{line(30)} {passage} {line(30)}"}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = {r.doc_id: r.tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(result) == set(clean) | {200 + i for i in range(10)} | {500}
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(vocabulary(word_pieces.VOCABULARY))
    assert all(result[i] == library.encode(clean[i], add_special_tokens=False).ids for i in clean)
    rest = {i: library.decode(result[i], skip_special_tokens=False) for i in (200, 500)}
    assert menu.split()[0] + " " + menu.split()[1] not in rest[200] and passage not in rest[500]

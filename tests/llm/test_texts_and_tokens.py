"""Words, BPE round trips and token counts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import licenses, texts, token_counts, word_pieces

tokenizers = pytest.importorskip("tokenizers")

# Made up for these tests, corrupted and mixed text included.
ODD_TEXTS = [
    None, "", " ", "Don't it's 'summer we'LL x're 'r 've'll'd' ''s\n's 123abc ÀÉ", "<|endoftext|>a<|startoftext|> b<|endoftext", "a b c\x1cd\x85e",
    "日本語 テスト😀!!", "a" * 300 + " " * 7, "ΑΣ Σ İstanbul é", "  x \n\n y  \t", "\x00a\x01", "word " * 2000, "<|endoftext|>",
]


def path(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def odd_documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string")


def test_words_end_with_their_text():
    block = next(texts.blocks(pa.array(["ab C", None, "c d", ""])))
    words = texts.find_words(block, texts.SPACED)
    assert [block.data[a:b].tobytes() for a, b in zip(words.start, words.end, strict=True)] == [b"ab", b"C", b"c", b"d"]
    assert words.first.tolist() == [0, 2, 2, 4, 4]
    hashes = texts.fingerprints(block, words, texts.SPACED)
    assert hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3


def test_round_trip_equals_library(spark):
    file = path(word_pieces.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(file)
    docs = odd_documents(spark)
    want = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, word_pieces.round_trip(docs, file).collect()), key=str) == sorted(want, key=str)
    encoded = word_pieces.encode(docs, file)
    assert encoded.columns == ["doc_id", "text", "tokens"]
    assert encoded.count() == docs.count()
    assert word_pieces.encode(docs.limit(0), file).count() == 0


def test_token_counts_equal_library(spark):
    file = path(token_counts.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(file)
    docs = odd_documents(spark)
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    got = token_counts.count_tokens(docs, file, limit=512).collect()
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(want, key=str)
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_license_scan(spark):
    rows = [
        (1, "Intro. " + licenses.NOTICES["bsd"][0].replace("binary", "bin") + " and more"),
        (2, "The MIT License; the mit-license"),
        (3, None),
        (4, "mit"),
        (4, "mit"),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].base_labels, got[1].labels, got[1].n_base) == ("", "bsd", 0) and 0.8 <= got[1].score < 1
    assert tuple(got[2])[1:] == (6, 2, 1, 4, "mit", "mit", 1.0)
    assert tuple(got[3])[1:] == (0, 0, None, None, "", "", 0.0)
    assert got[4].labels == ""

"""License scans: exact phrases, and blocks of text that contain a license notice's words.

A block is as many consecutive words as a notice has. It matches if it holds at
least ``percent`` of the notice's distinct words. This is an exact set-similarity
join, made fast by three filters that never lose a match:

* Words are ordered by how often they occur in all documents. A matching block
  must hold one of a notice's rarest words, so only places of those are looked at.
* A document with fewer words than a match needs is left out.
* Around a rare word, there must be enough places with words of the notice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import share_code
from marquee.sources.tables import table_path

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Paragraphs of common license notices, each of which is looked for by itself.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
        'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement',
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise",
    ),
    "apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "as is" basis, without warranties or conditions of any kind',
        "See the License for the specific language governing permissions and limitations under the License",
    ),
    "gpl": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose",
        "You should have received a copy of the GNU General Public License along with this program",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        'This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed',
        "In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "provided that the above copyright notice and this permission notice appear in all copies",
        'The software is provided "as is" and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness',
        "In no event shall the author be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution International License",
        "You must give appropriate credit, provide a link to the license, and indicate if changes were made",
    ),
}


def _hashes(text: str) -> np.ndarray:
    block = next(texts.blocks(pa.array([text])))
    return texts.fingerprints(block, texts.find_words(block, texts.ALPHANUMERIC), texts.ALPHANUMERIC)


@dataclass(frozen=True)
class Notice:
    """A notice's distinct words, rarest first, and what a matching block needs."""

    label: str
    words: np.ndarray
    length: int
    needed: int

    @property
    def rarest(self) -> np.ndarray:
        return self.words[: len(self.words) - self.needed + 1]


def word_counts(docs: DataFrame, text: str, wanted: np.ndarray) -> dict[int, int]:
    """How often each of the wanted words occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for block in texts.blocks(batch.column(0)):
                hashes = texts.fingerprints(block, texts.find_words(block, texts.ALPHANUMERIC), texts.ALPHANUMERIC)
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        yield pa.record_batch({"word": np.arange(len(wanted), dtype=np.int32), "n": total})

    rows = docs.select(text).mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n")).collect()
    return {int(wanted[word]): n for word, n in rows}


def order_notices(notices: dict[str, tuple[str, ...]], counts: dict[int, int], percent: int) -> list[Notice]:
    found = []
    for label, text in ((label, text) for label, parts in notices.items() for text in parts):
        hashes = _hashes(text)
        words = sorted(set(hashes.tolist()), key=lambda w: (counts.get(w, 0), w))
        found.append(Notice(label, np.array(words, np.uint64), len(hashes), math.ceil(len(words) * percent / 100)))
    return found


def phrase_places(hashes: np.ndarray, last: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """First words of all places of a phrase; ``last`` is the end of each word's document."""
    starts = np.flatnonzero(hashes == phrase[0])
    starts = starts[starts + len(phrase) <= last[starts]]
    for k, word in enumerate(phrase[1:], 1):
        starts = starts[hashes[starts + k] == word]
    return starts


def notice_matches(hashes: np.ndarray, first: np.ndarray, doc: np.ndarray, notice: Notice) -> dict[int, float]:
    """Documents with a matching block, and the largest share of the notice in one block."""
    rare = np.flatnonzero(np.isin(hashes, notice.rarest))
    if not len(rare):
        return {}
    low = np.maximum(rare - notice.length + 1, first[doc[rare]])
    high = np.minimum(rare + notice.length, first[doc[rare] + 1])
    member = np.isin(hashes, notice.words)
    before = np.append(0, np.cumsum(member))
    able = (before[high] - before[low] >= notice.needed) & (first[doc[rare] + 1] - first[doc[rare]] >= notice.needed)
    best: dict[int, float] = {}
    for text, a, b in zip(doc[rare[able]].tolist(), low[able].tolist(), high[able].tolist(), strict=True):
        near = hashes[a:b].tolist()
        known = member[a:b].tolist()
        for k in range(max(len(near) - notice.length, 0) + 1):
            held = len({w for w, m in zip(near[k : k + notice.length], known[k : k + notice.length], strict=True) if m})
            if held >= notice.needed:
                best[text] = max(best.get(text, 0.0), held / len(notice.words))
    return best


def scan_licenses(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, tuple[str, ...]] = NOTICES, percent: int = 80
) -> DataFrame:
    """One row per document with the places of license phrases and the labels found.

    Words, in lower case, are runs of ASCII letters and digits and of characters
    beyond ASCII. ``score`` is 1 where a phrase occurs, else the largest share of
    a notice that one block holds, or 0 without a match. Null and empty texts
    have no words. Repeated rows and null ids are kept.
    """
    share_code(docs.sparkSession)
    vocabulary = np.unique(np.concatenate([_hashes(notice) for parts in notices.values() for notice in parts]))
    ordered = order_notices(notices, word_counts(docs, text, vocabulary), percent)
    wanted = [(label, _hashes(phrase)) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {x: [] for x in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")}
            for block in texts.blocks(batch.column(1)):
                words = texts.find_words(block, texts.ALPHANUMERIC)
                hashes, doc = texts.fingerprints(block, words, texts.ALPHANUMERIC), words.text_of()
                last = words.first[1:][doc]
                places: dict[int, list[tuple[int, str]]] = {}
                for label, phrase in wanted:
                    for at in phrase_places(hashes, last, phrase).tolist():
                        places.setdefault(int(doc[at]), []).append((at - int(words.first[doc[at]]), label))
                scores: dict[int, dict[str, float]] = {}
                for notice in ordered:
                    for at, share in notice_matches(hashes, words.first, doc, notice).items():
                        own = scores.setdefault(at, {})
                        own[notice.label] = max(own.get(notice.label, 0.0), share)
                for i, n_words in enumerate(np.diff(words.first).tolist()):
                    base, more = places.get(i, []), scores.get(i, {})
                    labels = {label for _, label in base}
                    values = (
                        n_words, len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                        ",".join(sorted(labels)), ",".join(sorted(labels | set(more))), 1.0 if base else max(more.values(), default=0.0),
                    )
                    for column, value in zip(rows.values(), values, strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            columns = {name: pa.array(values, kind) for (name, values), kind in zip(rows.items(), kinds, strict=True)}
            yield pa.record_batch({"doc_id": batch.column(0)} | columns)

    schema = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(scan, schema)


def run_scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))

"""Benchmark decontamination: finding test phrases in documents through an FM-index.

Each shard of documents gets its own index over word numbers. Test phrases are
searched backwards, word by word, all at the same time; the ranks that this
takes come from a wavelet matrix. Occurrences are located by walking from their
suffixes to the nearest sampled one. The words they cover are then merged into
removal spans.

Words that no phrase contains can't be part of an occurrence. They are cut from
a shard before it is indexed, together with remains shorter than any phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.cluster import free_name, widened
from marquee.session import share_code
from marquee.sources.tables import table_path

SAMPLED = 8
#: Text of test items that is searched for in one pass; more of it takes further passes.
PASS_BYTES = 32 << 20


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, for many symbols and places at once."""

    def __init__(self, symbols: np.ndarray, most: int) -> None:
        self.levels = []
        for bit in range(most.bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            zeros_before = np.append(0, np.cumsum(~ones)).astype(np.int32)
            self.levels.append((bit, zeros_before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        first = np.zeros_like(place)
        for bit, zeros_before in self.levels:
            one = (symbol >> bit) & 1 == 1
            zeros, base = zeros_before[place], zeros_before[first]
            place = np.where(one, zeros_before[-1] + place - zeros, zeros)
            first = np.where(one, zeros_before[-1] + first - base, base)
        return place - first


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in alphabetical order, by doubling the compared length."""
    size, reach = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(size, np.int64)
        following[:-reach] = rank[reach:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key)
        fresh = np.append(0, np.cumsum(key[order[1:]] != key[order[:-1]]))
        rank[order] = fresh
        reach *= 2
        if fresh[-1] == size - 1 or reach >= size:
            return order


class ShardIndex:
    """An FM-index over rows of word numbers from 1 to ``most``; no match leaves its row."""

    def __init__(self, symbols: np.ndarray, begins: np.ndarray, most: int) -> None:
        rows = len(begins)
        row_of = np.cumsum(np.insert(np.zeros(len(symbols), np.int64), begins, 1))
        # Each row is led by a mark of its own, which settles the order of equal rows.
        order = suffix_order(np.insert(symbols + rows, begins, np.arange(rows)))
        text = np.insert(symbols, begins, 0)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last, most)
        self.before = np.append(0, np.cumsum(np.bincount(text, minlength=most + 1)))
        # A walk ends at a sampled suffix, or at the first word of its row.
        self.sampled = (order % SAMPLED == 0) | (self.last == 0)
        self.position = order - row_of[order]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; phrases are rows padded at the end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for step in range(phrases.shape[1]):
            alive = alive[(lengths[alive] > step) & (low[alive] < high[alive])]
            word = phrases[alive, lengths[alive] - 1 - step]
            low[alive] = self.before[word] + self.ranks.rank(word, low[alive])
            high[alive] = self.before[word] + self.ranks.rank(word, high[alive])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Places of the suffixes in the symbols that were indexed."""
        suffixes, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        walking = np.flatnonzero(~self.sampled[suffixes])
        while len(walking):
            at = suffixes[walking]
            word = self.last[at]
            suffixes[walking] = self.before[word] + self.ranks.rank(word, at)
            steps[walking] += 1
            walking = walking[~self.sampled[suffixes[walking]]]
        return self.position[suffixes] + steps


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as rows of word numbers, and the items that have each of them."""

    words: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    of_item: np.ndarray
    phrase: np.ndarray
    items: list[str]


def make_phrases(items: list[tuple[str | None, str | None]], width: int) -> Phrases | None:
    """All runs of ``width`` words of the items; an item of fewer words is one phrase."""
    rows: dict[tuple[int, ...], int] = {}
    pairs = []
    number = 0
    for block in texts.blocks(pa.array([text for _, text in items], pa.string())):
        words = texts.find_words(block, texts.ALPHANUMERIC)
        hashes = texts.fingerprints(block, words, texts.ALPHANUMERIC).tolist()
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            for k in range(a, max(b - width, a) + 1 if b > a else a):
                pairs.append((number, rows.setdefault(tuple(hashes[k : min(k + width, b)]), len(rows))))
            number += 1
    if not rows:
        return None
    vocabulary = np.unique(np.array([x for row in rows for x in row], np.uint64))
    lengths = np.array([len(row) for row in rows])
    numbers = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        numbers[i, : len(row)] = np.searchsorted(vocabulary, np.array(row, np.uint64)) + 1
    of_item, phrase = np.array(pairs).T
    order = np.argsort(phrase, kind="stable")
    return Phrases(vocabulary, numbers, lengths, of_item[order], phrase[order], [i for i, _ in items])


def find_phrases(block: texts.Block, words: texts.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences in a block: the first word of each, and its phrase."""
    none = np.zeros(0, np.int64)
    hashes = texts.fingerprints(block, words, texts.ALPHANUMERIC)
    at = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
    known = phrases.words[at] == hashes
    opens, closes = known.copy(), known.copy()
    opens[1:] &= ~known[:-1]
    closes[:-1] &= ~known[1:]
    cuts = words.first[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(known))]
    opens[cuts], closes[cuts - 1] = known[cuts], known[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    long = end - start >= phrases.lengths.min()
    start, size = start[long], (end - start)[long]
    if not len(start):
        return none, none
    begins = np.cumsum(size) - size
    origin = np.repeat(start - begins, size) + np.arange(size.sum())
    index = ShardIndex(at[origin] + 1, begins, len(phrases.words))
    low, high = index.search(phrases.numbers, phrases.lengths)
    count = high - low
    suffixes = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    return origin[index.locate(suffixes)], np.repeat(np.arange(len(count)), count)


def _item_passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    held, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator():
        held.append(tuple(row))
        size += len(row[1] or "")
        if size > PASS_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def mark_phrases(docs: DataFrame, benchmark: DataFrame, text: str, item_id: str, item_text: str, width: int, marks: str) -> DataFrame:
    """The documents with one more column, a struct of n_words, spans and items.

    ``spans`` are the merged runs of words that belong to an occurrence, as their
    first word and the one after; ``items`` names the test items that occur.
    """
    share_code(docs.sparkSession)
    kind = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"
    empty = F.struct(F.lit(None).cast("bigint").alias("n_words"), F.array().cast("array<struct<first:bigint,last:bigint>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = widened(docs, marks, kind)
    frame = docs.withColumn(marks, empty)
    passes = _item_passes(benchmark, item_id, item_text)
    for items in [next(passes, []), *passes]:
        phrases = docs.sparkSession.sparkContext.broadcast(make_phrases(items, width))

        def run(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _marks(batch.column(text), batch.column(marks).to_pylist(), phrases.value)
                column = pa.array(found, batch.schema.field(marks).type)
                yield batch.set_column(batch.schema.get_field_index(marks), marks, column)

        frame = frame.mapInArrow(run, schema)
    return frame


def _marks(column: pa.Array, earlier: list[dict], phrases: Phrases | None) -> list[dict]:
    found = []
    for block in texts.blocks(column):
        words = texts.find_words(block, texts.ALPHANUMERIC)
        steps = np.zeros(len(words) + 1, np.int64)
        items: dict[int, set[str | None]] = {}
        if phrases is not None and len(words):
            first, phrase = find_phrases(block, words, phrases)
            np.add.at(steps, first, 1)
            np.add.at(steps, first + phrases.lengths[phrase], -1)
            pairs = np.unique(np.stack([np.searchsorted(words.first, first, "right") - 1, phrase]), axis=1)
            left, right = np.searchsorted(phrases.phrase, pairs[1], "left"), np.searchsorted(phrases.phrase, pairs[1], "right")
            for doc, a, b in zip(pairs[0].tolist(), left.tolist(), right.tolist(), strict=True):
                items.setdefault(doc, set()).update(phrases.items[i] for i in phrases.of_item[a:b])
        hit = np.cumsum(steps) > 0
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            before = earlier[block.first + i]
            spans = [(s["first"], s["last"]) for s in before["spans"]]
            if i in items or spans:
                covered = hit[a:b].copy()
                for s, e in spans:
                    covered[s:e] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]])))
                spans = [{"first": s, "last": e} for s, e in edges.reshape(-1, 2).tolist()]
            found.append({"n_words": b - a, "spans": spans, "items": sorted(items.get(i, set()) - {None} | set(before["items"]))})
    return found


def keep_untested(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = 10) -> DataFrame:
    """The documents with every occurrence of a benchmark phrase cut out of their texts.

    All rows stay. Words, in lower case, are runs of ASCII letters and digits and
    of characters beyond ASCII. Text between cuts is joined by a space. Null and
    empty texts, and all texts under an empty benchmark, stay as they are.
    """
    marks = free_name(docs, "marks")
    marked = mark_phrases(docs, benchmark, text, item_id, item_text, width, marks)
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, spans = batch.column(text), batch.column(marks).to_pylist()
            changed = [i for i, mark in enumerate(spans) if mark["spans"]]
            if changed:
                values = column.to_pylist()
                for block in texts.blocks(column.take(pa.array(changed))):
                    words = texts.find_words(block, texts.ALPHANUMERIC)
                    for k in range(len(block)):
                        i = changed[block.first + k]
                        rest, at = [], block.offsets[k]
                        for span in spans[i]["spans"]:
                            rest.append(block.data[at : words.start[words.first[k] + span["first"]]].tobytes())
                            at = words.end[words.first[k] + span["last"] - 1]
                        rest.append(block.data[at : block.offsets[k + 1]].tobytes())
                        values[i] = b" ".join(x for x in (part.strip() for part in rest) if x).decode()
                column = pa.array(values, column.type)
            yield batch.set_column(batch.schema.get_field_index(text), text, column).select(columns)

    return marked.mapInArrow(cut, docs.schema)


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = 10) -> DataFrame:
    """One row per document: how many of its words belong to benchmark phrases, and of which items.

    Null and empty texts have no words. Repeated rows and null ids are kept.
    Items without an id count for words but are not named; items without words
    never occur.
    """
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    marked = mark_phrases(narrow, benchmark, "text", item_id, item_text, width, "marks").drop("text")
    hit = F.aggregate("marks.spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return marked.select(
        "doc_id",
        F.col("marks.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("marks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("marks.items", ","), 256).alias("items_sha256"),
        (F.size("marks.spans") > 0).alias("contaminated"),
    )


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of the benchmark's ten-word phrases in all documents."""
    return contamination(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))

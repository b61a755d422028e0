"""Removal of long byte strings that occur more than once in a collection.

A byte goes if some ``length``-byte string around it starts at another place
too, in the same document or elsewhere. Matches are found by a logarithmic index
family. Each new batch of suffixes is sorted into a suffix array, which becomes
the lowest level. As soon as two levels have similar sizes they are merged, and
the merge is also the scan for matches between them: equal suffixes become
neighbours. Every suffix thus takes part in few merges. Suffixes are compared by
fingerprints of the bytes that matter, so arrays are in order of fingerprints
rather than of the alphabet.

Two passes keep the arrays small. In every string of ``length`` bytes, the
``ANCHOR`` bytes with the lowest hash are its anchor; neighbouring strings
mostly share theirs and form a run. The first pass indexes one suffix per run.
Runs that agree throughout are repeated as a whole, and those that share an
anchor but differ further out are where matches begin or end. Only for these,
the second pass indexes every suffix.

Documents with the same text have the same repeats, so they are addressed by a
hash of their text, which also makes repeated rows and missing ids harmless.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.cluster import stored
from marquee.session import share_code
from marquee.sources.tables import table_path

ANCHOR = 128
_PLACE_BITS = np.uint64(28)


class IndexFamily:
    """Suffix arrays of geometrically growing sizes, which find equal suffixes as they merge.

    An entry has an anchor, a suffix fingerprint and further numbers. After
    ``finish``, ``repeated`` marks entries whose suffix equals another's, and
    ``disputed`` those next to another suffix with the same anchor.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, *columns: np.ndarray) -> None:
        kinds = [(f"f{i}", column.dtype) for i, column in enumerate(columns)]
        batch = np.zeros(len(columns[0]), [*kinds, ("repeated", bool), ("disputed", bool)])
        for i, column in enumerate(columns):
            batch[f"f{i}"] = column
        self.levels.append(self._scanned(batch))
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            self._merge()

    def _merge(self) -> None:
        self.levels.append(self._scanned(np.concatenate([self.levels.pop(), self.levels.pop()])))

    @staticmethod
    def _scanned(level: np.ndarray) -> np.ndarray:
        level = level[np.lexsort((level["f1"], level["f0"]))]
        anchor = level["f0"][1:] == level["f0"][:-1]
        equal = anchor & (level["f1"][1:] == level["f1"][:-1])
        for name, found in (("repeated", equal), ("disputed", anchor & ~equal)):
            level[name][1:] |= found
            level[name][:-1] |= found
        return level

    def finish(self) -> np.ndarray | None:
        while len(self.levels) > 1:
            self._merge()
        return self.levels[0] if self.levels else None


def suffix_runs(block: texts.Block, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same anchor: text, first string, count, anchor, fingerprint."""
    anchors = texts.byte_windows(block, ANCHOR)
    count = len(block.data) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    width = length - ANCHOR + 1
    keys = np.full(-(-len(anchors) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[: len(anchors)] = (anchors >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(anchors), dtype=np.uint64)
    table = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(table, 1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    anchor = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    anchor = anchor.astype(np.int64)
    closed = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(closed, np.maximum(block.offsets[1:] - length + 1, block.offsets[:-1]), 1)
    np.add.at(closed, block.offsets[1:], -1)
    open_ = np.cumsum(closed)[:count] == 0
    change = np.append(True, (anchor[1:] != anchor[:-1]) | ~open_[:-1]) & open_
    first = np.flatnonzero(change)
    last = np.flatnonzero(np.append(change[1:] | ~open_[1:], True) & open_)
    context = texts.fingerprints(block, texts.Words(first, last + length, block.offsets), texts.LINES)
    own = anchor[first]
    context = texts.mix(context + (own - first).astype(np.uint64))
    text = np.searchsorted(block.offsets, first, "right") - 1
    return text, first - block.offsets[text], last - first + 1, anchors[own], context


def _run_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index a task's runs and return those that repeat or are disputed."""
    family = IndexFamily()
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        if len(columns) == 3:  # single suffixes, which are their own anchors
            columns = [columns[0], *columns, np.ones(batch.num_rows, np.int32)]
        family.add(*columns)
    level = family.finish()
    if level is not None:
        found = level[level["repeated"] | level["disputed"]]
        names = {"text_key": "f2", "first": "f3", "n": "f4", "repeated": "repeated", "disputed": "disputed"}
        yield pa.record_batch({name: np.ascontiguousarray(found[field]) for name, field in names.items()})


def repeated_strings(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Starts of all strings that occur more than once: text_key, first, n.

    ``text_key`` is the text's xxhash64; the strings start at bytes ``first`` to
    ``first + n - 1``. Texts shorter than ``length`` bytes, null and empty ones
    have none.
    """
    share_code(docs.sparkSession)
    keyed = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in texts.blocks(batch.column(1)):
                own, first, n, anchor, context = suffix_runs(block, length)
                yield pa.record_batch(
                    {"anchor": anchor.view(np.int64), "suffix": context.view(np.int64), "text_key": keys[block.first + own], "first": first.astype(np.int32), "n": n.astype(np.int32)}
                )

    found_entry = "text_key bigint, first int, n int, repeated boolean, disputed boolean"
    first_pass = keyed.mapInArrow(runs, "anchor bigint, suffix bigint, text_key bigint, first int, n int").repartition("anchor").mapInArrow(_run_index, found_entry)
    first_pass = stored(first_pass.groupBy("text_key", "first", "n").agg(F.max("repeated").alias("repeated"), F.max("disputed").alias("disputed")), "repeated-runs")
    disputed = first_pass.filter("disputed").groupBy("text_key").agg(F.collect_list(F.struct("first", "n")).alias("runs"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, listed = batch.column("text_key").to_numpy(), batch.column("runs")
            values, ends = listed.flatten(), np.append(0, np.cumsum(listed.value_lengths().to_numpy()))
            first, n = (values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            for block in texts.blocks(batch.column("text")):
                a, b = ends[block.first], ends[block.first + len(block)]
                own = np.repeat(np.arange(len(block)), np.diff(ends[block.first : block.first + len(block) + 1]))
                size = n[a:b]
                place = np.repeat(first[a:b] - np.cumsum(size) + size, size) + np.arange(size.sum())
                own = np.repeat(own, size)
                suffix = texts.byte_windows(block, length)[block.offsets[own] + place].view(np.int64)
                yield pa.record_batch({"suffix": suffix, "text_key": keys[block.first + own], "first": place.astype(np.int32)})

    second_pass = keyed.join(disputed, "text_key").mapInArrow(suffixes, "suffix bigint, text_key bigint, first int").repartition("suffix").mapInArrow(_run_index, found_entry)
    columns = ("text_key", "first", "n")
    return first_pass.filter("repeated").select(*columns).union(second_pass.filter("repeated").select(*columns).distinct())


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per document with its remaining bytes: doc_id, n_bytes, n_removed, n_spans, kept.

    The rest is binary, since a cut may fall inside a character. All occurrences
    of a repeated string go, the first one too. A null text is an empty one.
    """
    strings = repeated_strings(docs, text, length).groupBy("text_key").agg(F.collect_list(F.struct("first", "n")).alias("strings"))
    strings = stored(strings, "repeated-strings")
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for content, listed in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("strings"), strict=True):
                removed = spans = 0
                kept = content
                if listed.is_valid:
                    first, n = (listed.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                    steps = np.zeros(len(content) + 1, np.int64)
                    np.add.at(steps, first, 1)
                    np.add.at(steps, first + n - 1 + length, -1)
                    gone = np.cumsum(steps)[:-1] > 0
                    removed = int(np.count_nonzero(gone))
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
                    kept = np.frombuffer(content, np.uint8)[~gone].tobytes()
                for column, value in zip(rows.values(), (len(content), removed, spans, kept), strict=True):
                    column.append(value)
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | {k: pa.array(v, pa.binary() if k == "kept" else pa.int64()) for k, v in rows.items()})

    return keyed.join(strings, "text_key", "left").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def run_repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur more than once."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Removal of lines that recur across documents, such as menus, notices and footers.

Lines are parsed by a tree of fixed depth. The first level is the number of
words, the next ones are the leading words, where a word with a digit counts as
a variable field. Within a leaf, lines are grouped with the most used line that
has at least half of the remaining words at the same places. Such a group is a
template, and templates that many different texts use are boilerplate.

Copies of a whole document share all of their lines without any being
boilerplate; they are for document deduplication to judge. So the texts behind a
template count only as far as they are unrelated: exact copies are one text, and
so are texts that have a good part of their short runs of words in common, as
edited copies do and other texts don't. Similarity is estimated from the lowest
hashes of these runs. A few unrelated texts per template are enough to tell, so
no text is compared with more than that few.

Long lines are passages rather than templates. One that occurs again, in however
few texts, stays only once: in the text with the lowest key among those that have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.cluster import free_name, split_by_key, stored, widened
from marquee.session import share_code
from marquee.sources.tables import table_path

DEPTH = 6
#: Shorter lines are never templates.
LEAST_WORDS = 4
#: Unrelated texts that must use a template before it is dropped.
LEAST_TEXTS = 5
#: Lines of more words are passages, which stay only once.
PASSAGE_WORDS = 50
#: Texts are related if they share this much of their runs of RUN_WORDS words.
RELATED_PERCENT = 30
#: A line of LEAST_WORDS words has at least one run.
RUN_WORDS = LEAST_WORDS
#: Hashes of runs that stand for a text.
SKETCH = 64
#: Parts in which the texts of one template are compared first.
PARTS = 64

_VARIABLE = np.uint64(1)


@dataclass(frozen=True)
class ParsedLines:
    """A block's lines with their leaves, numbers of words, and whether they can be templates.

    ``shape`` is a hash of all words of a line, with variable fields all alike.
    Lines that are short, or whose leading words are mostly variable fields, can't.
    ``hashes`` are those of the block's words. ``passage`` is a hash of all of a
    line's bytes, and ``long`` tells which lines are passages.
    """

    lines: texts.Words
    leaf: np.ndarray
    count: np.ndarray
    able: np.ndarray
    words: texts.Words
    hashes: np.ndarray
    shape: np.ndarray
    #: 16 bits of each word that follows the leading ones, for lines that can be templates.
    rest: pa.BinaryArray
    passage: np.ndarray
    long: np.ndarray

    def again(self) -> np.ndarray:
        """Passages that occurred earlier in the same text."""
        places = np.flatnonzero(self.long)
        pairs = np.stack([self.lines.text_of()[places], self.passage[places]], 1)
        again = self.long.copy()
        again[places[np.unique(pairs, axis=0, return_index=True)[1]]] = False
        return again


def parse_lines(block: texts.Block) -> ParsedLines:
    lines = texts.find_words(block, texts.LINES)
    words = texts.find_words(block, texts.SPACED)
    hashes = texts.fingerprints(block, words, texts.SPACED)
    digits = np.append(0, np.cumsum((block.data >= 48) & (block.data <= 57)))
    fields = np.where(digits[words.end] > digits[words.start], _VARIABLE, hashes)
    first = np.searchsorted(words.start, lines.start)
    count = np.searchsorted(words.start, lines.end) - first
    leaf = count.astype(np.uint64)
    variable = np.zeros(len(leaf), np.int64)
    padded = np.append(fields, np.zeros(DEPTH, np.uint64))
    for level in range(DEPTH):
        word = np.where(level < count, padded[first + level], 0)
        variable += word == _VARIABLE
        leaf = texts.mix(leaf + word)
    able = (count >= LEAST_WORDS) & (2 * variable <= np.minimum(count, DEPTH))
    place = np.arange(len(words)) - np.repeat(first, count)
    total = np.append(np.uint64(0), np.cumsum(texts.mix(fields + texts.mix(place.astype(np.uint64)))))
    shape = texts.mix(leaf + total[first + count] - total[first]).view(np.int64)
    rest = (fields >> np.uint64(48)).astype(np.uint16)[(place >= DEPTH) & np.repeat(able, count)]
    ends = np.append(0, np.cumsum(2 * np.maximum(count[able] - DEPTH, 0))).astype(np.int32)
    rest = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(rest)])
    return ParsedLines(lines, leaf.view(np.int64), count, able, words, hashes, shape, rest, texts.fingerprints(block, lines, texts.LINES).view(np.int64), count > PASSAGE_WORDS)


def _lists(owner: np.ndarray, size: int, values: np.ndarray | pa.Array) -> pa.ListArray:
    """One list per owner from 0 to ``size`` - 1; the values are in order of their owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(size + 1)), pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def sketches(parsed: ParsedLines) -> pa.ListArray:
    """Per text the SKETCH lowest distinct hashes of its runs of RUN_WORDS words."""
    runs = (texts.windows(parsed.hashes, RUN_WORDS) >> np.uint64(33)).astype(np.int64)
    owner = parsed.words.text_of()
    inside = owner[: len(runs)] == owner[len(owner) - len(runs) :]
    keys = np.unique(owner[: len(runs)][inside] << 31 | runs[inside])
    owner = keys >> 31
    low = np.arange(len(keys)) - np.searchsorted(owner, owner) < SKETCH
    return _lists(owner[low], len(parsed.words.first) - 1, (keys[low] & 0x7FFFFFFF).astype(np.int32))


def related(one: set[int], other: set[int]) -> bool:
    """Whether the texts behind two sketches have RELATED_PERCENT of their runs in common."""
    lowest = sorted(one | other)[:SKETCH]
    return 100 * sum(x in one and x in other for x in lowest) >= RELATED_PERCENT * len(lowest)


def unrelated_users(users: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` texts per template of which none is related to another: template, text_key, sketch.

    Texts are taken in order of their keys, first within each of PARTS parts and
    then among those that the parts kept. A template that very many texts use is
    thus dealt to several tasks, and the result is the same however rows are dealt.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            kept = []
            for i, key in enumerate(zip(batch.column("template").to_pylist(), batch.column("part").to_pylist(), strict=True)):
                if key != group:
                    group, held = key, []
                if len(held) < most:
                    sketch = set(batch.column("sketch")[i].as_py())
                    if not any(related(sketch, other) for other in held):
                        held.append(sketch)
                        kept.append(i)
            yield batch.take(pa.array(kept, pa.int64()))

    for part in (F.pmod("text_key", F.lit(PARTS)), F.lit(0).cast("long")):
        dealt = users.select("template", part.alias("part"), "text_key", "sketch").repartition("template", "part")
        users = dealt.sortWithinPartitions("template", "part", "text_key").mapInArrow(pick, dealt.schema)
    return users.drop("part")


def group_shapes(leaf: pa.Table) -> pa.Table:
    """The template of each of a leaf's shapes, named by its most used shape."""
    leaf = leaf.sort_by([("n", "descending"), ("shape", "ascending")])
    shape, rest = leaf["shape"].to_numpy(), leaf["rest"].to_pylist()
    words = np.frombuffer(b"".join(rest), np.uint16).reshape(len(rest), -1)
    template, left = shape.copy(), np.arange(len(shape))
    while len(left):
        alike = 2 * (words[left] == words[left[0]]).sum(1) >= words.shape[1]
        template[left[alike]] = shape[left[0]]
        left = left[~alike]
    return pa.table({"shape": shape, "template": template})


def recurring_lines(docs: DataFrame, text: str, least_texts: int) -> DataFrame:
    """Per text that loses lines: text_key (its xxhash64) and marks, the lines' shapes or passages."""
    keyed = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in texts.blocks(batch.column(1)):
                parsed = parse_lines(block)
                owner = parsed.lines.text_of()[parsed.able]
                columns = [pa.array(parsed.leaf[parsed.able]), pa.array(parsed.shape[parsed.able]), parsed.rest]
                shapes = _lists(owner, len(block), pa.StructArray.from_arrays(columns, ["leaf", "shape", "rest"]))
                passages = _lists(parsed.lines.text_of()[parsed.long], len(block), parsed.passage[parsed.long])
                yield pa.record_batch({"text_key": keys[block.first : block.first + len(block)], "sketch": sketches(parsed), "shapes": shapes, "passages": passages})

    parsed = stored(keyed.mapInArrow(parse, "text_key bigint, sketch array<int>, shapes array<struct<leaf:bigint,shape:bigint,rest:binary>>, passages array<bigint>"), "parsed-lines")
    lines = parsed.select("text_key", F.inline("shapes"))
    again = stored(lines.groupBy("leaf").agg(F.count("*").alias("lines")).filter(F.col("lines") >= least_texts).select("leaf"), "recurring-leaves")
    used = stored(split_by_key(lines, "leaf", again)[0].join(again, "leaf", "left_semi").distinct(), "line-shapes")
    often = used.groupBy("leaf").agg(F.count("*").alias("texts")).filter(F.col("texts") >= least_texts).select("leaf")
    shapes = used.groupBy("leaf", "shape", "rest").agg(F.count("*").alias("n")).join(often, "leaf")
    templates = stored(shapes.groupBy("leaf").applyInArrow(group_shapes, "shape bigint, template bigint"), "line-templates")
    users = stored(used.select("text_key", "shape").join(templates, "shape"), "line-users")
    enough = users.groupBy("template").agg(F.count("*").alias("texts")).filter(F.col("texts") >= least_texts).select("template")
    asked = stored(users.join(enough, "template").select("text_key", "template").distinct(), "template-users")
    sketched = split_by_key(parsed.select("text_key", "sketch"), "text_key", asked)[0].distinct().join(asked, "text_key")
    unrelated = unrelated_users(sketched, least_texts).groupBy("template").agg(F.count("*").alias("texts"))
    boilerplate = stored(unrelated.filter(F.col("texts") >= least_texts).select("template"), "boilerplate")
    passages = parsed.select("text_key", F.explode("passages").alias("mark")).distinct()
    shared = passages.groupBy("mark").agg(F.min("text_key").alias("keeper"), F.count("*").alias("texts")).filter("texts > 1")
    elsewhere = passages.join(shared, "mark").filter("text_key != keeper").select("text_key", "mark")
    marks = users.join(boilerplate, "template").select("text_key", F.col("shape").alias("mark")).union(elsewhere)
    return stored(marks.groupBy("text_key").agg(F.collect_list("mark").alias("marks")), "recurring-lines")


def drop_recurring_lines(docs: DataFrame, text: str = "text", least_texts: int = LEAST_TEXTS, counts: str | None = None) -> DataFrame:
    """The documents without lines whose template at least ``least_texts`` unrelated texts use, and with each passage only once.

    All rows and columns stay. Null and empty texts stay as they are, and so do
    blank lines, lines of fewer than LEAST_WORDS words and lines that begin with
    mostly variable fields. If ``counts`` is given,
    a column of that name tells how many lines each text had and lost.
    """
    share_code(docs.sparkSession)
    key, listed = free_name(docs, "text_key"), free_name(docs, "recurring")
    counts, extra = counts or free_name(docs, "line_counts"), counts is not None
    found = recurring_lines(docs, text, least_texts).select(F.col("text_key").alias(key), F.col("marks").alias(listed))
    losing, whole = split_by_key(docs.withColumn(key, F.xxhash64(text)), key, found)
    joined = losing.join(found.hint("shuffle_hash"), key, "left").unionByName(whole.withColumn(listed, F.lit(None).cast("array<bigint>"))).drop(key)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, recurring = batch.column(text), batch.column(listed)
            values: dict[int, str] = {}
            amounts = np.zeros((len(column), 2), np.int64)
            for block in texts.blocks(column):
                parsed = parse_lines(block)
                lines, again = parsed.lines, parsed.again()
                for i, (a, b) in enumerate(zip(lines.first[:-1].tolist(), lines.first[1:].tolist(), strict=True)):
                    row = block.first + i
                    amounts[row, 0] = b - a
                    gone = again[a:b]
                    if recurring[row].is_valid:
                        marks = recurring[row].values.to_numpy()
                        gone = gone | np.isin(parsed.shape[a:b], marks) & parsed.able[a:b] | np.isin(parsed.passage[a:b], marks) & parsed.long[a:b]
                    if gone.any():
                        keep = np.ones(block.offsets[i + 1] - block.offsets[i], bool)
                        for start, end in zip(lines.start[a:b][gone] - block.offsets[i], lines.end[a:b][gone] - block.offsets[i], strict=True):
                            keep[start : end + 1] = False
                        values[row] = block.data[block.offsets[i] : block.offsets[i + 1]][keep].tobytes().decode()
                        amounts[row, 1] = np.count_nonzero(gone)
            if values:
                whole = column.to_pylist()
                for row, value in values.items():
                    whole[row] = value
                batch = batch.set_column(batch.schema.get_field_index(text), text, pa.array(whole, column.type))
            batch = batch.drop_columns([listed])
            yield batch.append_column(counts, pa.StructArray.from_arrays([pa.array(x) for x in amounts.T.copy()], ["lines", "dropped"])) if extra else batch

    return joined.mapInArrow(cut, widened(docs, counts, "struct<lines:bigint,dropped:bigint>") if extra else docs.schema)


def run_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that each document had and lost to recurring templates, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    cut = drop_recurring_lines(docs, counts="counts")
    return cut.select("doc_id", F.col("counts.lines").alias("n_lines"), F.col("counts.dropped").alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

"""Quality rules whose limits follow each language and source instead of being fixed.

Every text gets a few measures. For each measure, quantile sketches are built
per language and source; sketches merge, so small groups borrow the sketch of
their whole language and, failing that, of all documents. A document is
rejected when a measure lies far outside the middle half of its group. The
distance is ``reach`` times the width of that middle half, and at least the
measure's least width, so that a uniform group doesn't reject slight deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.cluster import free_name, stored, widened
from marquee.session import share_code
from marquee.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
#: Measures and the least width that the middle half of a group is taken to have.
MEASURES = {"symbol_share": 0.01, "repeated_lines": 0.15, "repeated_words": 0.1, "capital_share": 0.03, "word_length": 0.5}
#: Groups of fewer documents use the limits of their language.
LEAST_GROUP = 100


def count_features(column: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of every text of a column; all are 0 for a null or empty text."""
    parts = []
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for block in texts.blocks(column):
        words = texts.find_words(block, texts.SPACED_EXACT)
        lines = texts.find_words(block, texts.LINES)
        lines_of = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
        line_hashes = texts.fingerprints(block, lines, texts.LINES)
        runs = texts.windows(texts.fingerprints(block, words, texts.SPACED_EXACT), WINDOW)

        def within(flags: np.ndarray, offsets: np.ndarray = block.offsets) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])

        inside = texts.SPACED_EXACT.member[block.data]
        out = np.zeros((len(block), len(COUNTS)), np.int64)
        out[:, 0] = np.diff(words.first)
        out[:, 1] = within(inside & ((block.data & 0xC0) != 0x80))
        out[:, 2] = within(is_symbol[block.data])
        out[:, 5] = within(lines_of, lines.first)
        out[:, 6] = within((block.data >= 65) & (block.data <= 90))
        for i, (a, b, c, d) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), lines.first[:-1].tolist(), lines.first[1:].tolist(), strict=True)):
            if d - c > 1:
                full = line_hashes[c:d][lines_of[c:d]]
                out[i, 3] = len(full) - len(np.unique(full))
            if b - a > WINDOW:
                own = runs[a : b - WINDOW + 1]
                ordered = np.sort(own)
                twice = ordered[1:][ordered[1:] == ordered[:-1]]
                if len(twice):
                    steps = np.zeros(b - a + 1, np.int64)
                    found = np.flatnonzero(np.isin(own, twice))
                    steps[found] += 1
                    steps[found + WINDOW] -= 1
                    out[i, 4] = np.count_nonzero(np.cumsum(steps))
        parts.append(out)
    table = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
    return {name: table[:, k] for k, name in enumerate(COUNTS)}


def with_counts(docs: DataFrame, text: str, name: str) -> DataFrame:
    """The documents with one more column: a struct of the COUNTS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_features(batch.column(text))
            yield batch.append_column(name, pa.StructArray.from_arrays([pa.array(x) for x in counts.values()], list(counts)))

    return docs.mapInArrow(run, widened(docs, name, "struct<" + ",".join(f"{x}:bigint" for x in COUNTS) + ">"))


def _measures(counts: Column) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "word_length": share("word_chars", "n_words"),
    }


def base_failed(counts: Column) -> Column:
    """Too short, or more than 30 percent of the words in repeated runs."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def adaptive_limits(measured: DataFrame, counts: str, lang: str, source: str, reach: float) -> DataFrame:
    """Per language and source the lowest and highest accepted value of each measure."""
    sketches = [F.kll_sketch_agg_double(x.cast("double")).alias(name) for name, x in _measures(F.col(counts)).items()]
    groups = stored(
        measured.filter(~base_failed(F.col(counts))).groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(F.count("*").alias("size"), *sketches),
        "quality-sketches",
    )
    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]
    of_lang = groups.groupBy("lang").agg(F.sum("size").alias("size"), *merged).alias("l")
    of_all = groups.agg(F.sum("size").alias("size"), *merged).alias("a")
    groups = groups.alias("g")
    joined = groups.join(of_lang, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(of_all))
    limits = []
    for name, least in MEASURES.items():
        sketch = F.when(F.col("g.size") >= LEAST_GROUP, F.col(f"g.{name}")).when(F.col("l.size") >= LEAST_GROUP, F.col(f"l.{name}")).otherwise(F.col(f"a.{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        width = reach * F.greatest(high - low, F.lit(least))
        limits.append(F.struct((low - width).alias("low"), (high + width).alias("high")).alias(name))
    return joined.select(F.col("g.lang").alias("lang"), F.col("g.source").alias("source"), F.struct(*limits).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame, counts: str, lang: str, source: str, kept: str) -> DataFrame:
    """Join every document with its group's limits and add the verdict.

    The limits were stored with their size, so Spark broadcasts them if they are
    small; otherwise adaptive execution splits the rows of a very large group.
    """
    names = {x: free_name(measured, f"limits_{x}") for x in limits.columns}
    limits = limits.withColumnsRenamed(names)
    joined = measured.join(limits, F.col(lang).eqNullSafe(F.col(names["lang"])) & F.col(source).eqNullSafe(F.col(names["source"])), "left")
    fits = F.lit(True)
    for name, value in _measures(F.col(counts)).items():
        fits &= value.between(F.col(names["limits"])[name]["low"], F.col(names["limits"])[name]["high"])
    verdict = ~base_failed(F.col(counts)) & F.coalesce(fits, F.lit(True))
    return joined.withColumn(kept, verdict).drop(*limits.columns)


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", reach: float = 3.0) -> DataFrame:
    """The documents that pass the base rules and the limits of their language and source.

    Rows stay as they are. Null languages or sources form groups of their own.
    Null, empty and very short texts fail; repeated rows are judged alike.
    """
    share_code(docs.sparkSession)
    counts = free_name(docs, "text_counts")
    narrow = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    limits = stored(adaptive_limits(with_counts(narrow, "text", counts), counts, "lang", "source", reach), "quality-limits")
    kept = free_name(docs, "kept")
    return judge(with_counts(docs, text, counts), limits, counts, lang, source, kept).filter(kept).select(*docs.columns)


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source", reach: float = 3.0) -> DataFrame:
    """One row per document with its counts, whether the base rules fail, and the verdict.

    Null and empty texts have no words and fail.
    """
    share_code(docs.sparkSession)
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    measured = stored(with_counts(narrow, "text", "counts").drop("text"), "quality-counts")
    limits = stored(adaptive_limits(measured, "counts", "lang", "source", reach), "quality-limits")
    return judge(measured, limits, "counts", "lang", "source", "kept").select(
        "doc_id", *(F.col(f"counts.{x}") for x in COUNTS[:5]), base_failed(F.col("counts")).alias("base_failed"), "kept"
    )


def run_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_report(spark.read.parquet(table_path(tables_dir, "documents")))

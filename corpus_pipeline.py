"""Turns raw documents into a clean, tokenised training corpus, one stage after the other.

Every stage works on all documents that the stage before it kept. Results are
written as Parquet between stages, so a stage can be run again by itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontaminate, line_templates, quality, similar_sets, word_pieces
from marquee.llm.cluster import stored
from marquee.sources.tables import table_path


def reject_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality.keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that recur across documents."""
    return line_templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return similar_sets.keep_one_each(docs)


def remove_test_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontaminate.keep_untested(docs, benchmark).withColumn("n_chars", F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace texts by the ids of their tokens, under the word vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.VOCABULARY)
    return word_pieces.encode(docs, path).drop("text").withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_poor),
    ("line deduplication", drop_boilerplate),
    ("near-copies", drop_near_copies),
    ("benchmark decontamination", remove_test_passages),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

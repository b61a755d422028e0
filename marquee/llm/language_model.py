"""Log-probabilities of whole documents under word counts and a recurrent model.

Word counts come from all training documents. The recurrent model predicts the
most frequent words and, as one symbol, "another word", which the counts then
resolve. Its weights are fitted to all training documents too: every task trains
on those of its partition, and the tasks' weights are averaged after each round.

Counts of the most frequent words go to every task. The other words of each
document are looked up by a join, so the vocabulary may grow without limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import recurrent, texts
from marquee.llm.cluster import stored
from marquee.session import share_code
from marquee.sources.tables import table_path

#: Words whose counts every task holds at most (24 bytes each).
SHARED_WORDS = 1 << 18
#: Tokens that a task holds and trains on at a time, at least.
TRAINED_TOKENS = 500_000
#: Each round takes its share of the documents.
ROUNDS = 2
#: Pieces in which weights are averaged, so that no task holds all tasks' weights.
PIECES = 64
END_WORD = int(texts.mix(np.zeros(1, np.uint64) + np.uint64(1)).view(np.int64)[0])
OTHER = recurrent.SYMBOLS - 1


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block its first text, all token hashes with an end after each text, and the texts' sizes."""
    for block in texts.blocks(column):
        words = texts.find_words(block, texts.SPACED)
        hashes = texts.fingerprints(block, words, texts.SPACED).view(np.int64)
        yield block.first, np.insert(hashes, words.first[1:], END_WORD), np.diff(words.first) + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """Counts of all words in the column text, ends of documents included: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, tokens, _ in _tokens(batch.column(0)):
                new, amount = np.unique(tokens, return_counts=True)
                words, kind = np.unique(np.concatenate([words, new]), return_inverse=True)
                n = np.bincount(kind, np.concatenate([n, amount]), len(words)).astype(np.int64)
                if len(words) > 4 * SHARED_WORDS:
                    yield pa.record_batch({"word": words, "n": n})
                    words, n = words[:0], n[:0]
        yield pa.record_batch({"word": words, "n": n})

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, sorted, with their counts and the model's symbols."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    #: Log-probability to add for the words behind OTHER, besides log10(count + 0.5).
    other_share: float

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token whether it is here, its count and its symbol."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        return known, np.where(known, self.counts[at], 0), np.where(known, self.symbols[at], OTHER)


def make_lexicon(counts: DataFrame, tokens: int, distinct: int) -> tuple[Lexicon, np.ndarray]:
    """The lexicon, and how often each of the model's symbols occurs."""
    others, least = counts.filter(F.col("word") != END_WORD), 0
    # Words are taken down to a count above which at most SHARED_WORDS remain.
    size = F.floor(8 * F.log2("n"))
    held = 0
    for step, kinds in others.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += kinds
        if held > SHARED_WORDS:
            least = step + 1
            break
    top = others.filter(size >= least).toArrow()
    ends = counts.filter(F.col("word") == END_WORD).agg(F.sum("n")).first()[0] or 0
    words = np.append(END_WORD, top["word"].to_numpy())
    n = np.append(ends, top["n"].to_numpy())
    rank = np.append(0, np.lexsort((words[1:], -n[1:])) + 1)
    words, n = words[rank], n[rank]
    symbols = np.minimum(np.arange(len(words)), OTHER)
    frequency = np.bincount(symbols, n, recurrent.SYMBOLS)
    others, kinds = tokens - n[:OTHER].sum(), max(distinct - OTHER, 0)
    frequency[OTHER] = others
    order = np.argsort(words)
    return Lexicon(words[order], n[order], symbols[order], -np.log10(others + 0.5 * (kinds + 1))), frequency


def train_on_all(weights: recurrent.Weights, parts: Iterator[np.ndarray]) -> tuple[recurrent.Weights, int]:
    """Train on all symbols, a bounded number at a time; returns the weights and how many symbols there were."""
    held, size, total = [], 0, 0
    for symbols in parts:
        if size >= TRAINED_TOKENS:
            weights = recurrent.train(weights, np.concatenate(held))
            held, size = [], 0
        held.append(symbols)
        size += len(symbols)
        total += len(symbols)
    return (recurrent.train(weights, np.concatenate(held)) if held else weights), total


def fit(train: DataFrame, lexicon, frequency: np.ndarray) -> recurrent.Weights:
    """Fit the recurrent model to the column text of all rows, each partition by itself.

    Small partitions are joined, as little can be learnt from a few texts alone.
    """
    weights = recurrent.initial_weights(frequency)
    train = train.coalesce(max(int(frequency.sum()) // TRAINED_TOKENS, 1))
    for turn in range(ROUNDS):
        shared = train.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            learnt, n = train_on_all(shared.value, (lexicon.value.find(tokens)[2] for batch in batches for _, tokens, _ in _tokens(batch.column(0))))
            if n:
                pieces = np.array_split(np.concatenate([x.ravel() for x in learnt.values()]), PIECES)
                yield pa.record_batch({"piece": np.arange(PIECES), "n": np.full(PIECES, n), "weights": pa.array([x.tobytes() for x in pieces])})

        dealt = train.filter(F.pmod(F.shiftright(F.xxhash64("text"), 20), F.lit(ROUNDS)) == turn).select("text")
        learnt = dealt.mapInArrow(learn, "piece bigint, n bigint, weights binary").repartition(PIECES, "piece").mapInArrow(average, "piece bigint, weights binary").collect()
        if learnt:
            flat = np.frombuffer(b"".join(row.weights for row in sorted(learnt, key=lambda row: row.piece)), np.float32)
            pieces = np.split(flat, np.cumsum([x.size for x in weights.values()])[:-1])
            weights = {name: piece.reshape(old.shape) for (name, old), piece in zip(weights.items(), pieces, strict=True)}
    return weights


def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of each piece of the weights, by the tokens behind it, one batch at a time."""
    total: dict[int, np.ndarray] = {}
    tokens: dict[int, int] = {}
    for batch in batches:
        for piece, n, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[piece] = total.get(piece, 0) + n * np.frombuffer(weights, np.float32).astype(float)
            tokens[piece] = tokens.get(piece, 0) + n
    means = [(total[k] / tokens[k]).astype(np.float32).tobytes() for k in total]
    yield pa.record_batch({"piece": pa.array(total, pa.int64()), "weights": pa.array(means, pa.binary())})


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its base score by word counts and the model's score.

    Both are log10-probabilities of the whole text and its end. A null or empty
    text is just an end. Rows without an id are training documents; repeated rows
    are scored alike, and each copy adds to the word counts. An empty table gives no rows.
    The model's scores, not the base scores, depend slightly on how rows are dealt to tasks.
    """
    share_code(docs.sparkSession)
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), held_out(F.col(doc_id)).alias("held_out"))
    train = named.filter(~F.col("held_out"))
    counts = stored(word_counts(train), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    context = docs.sparkSession.sparkContext
    lexicon, frequency = make_lexicon(counts, tokens, distinct)
    lexicon = context.broadcast(lexicon)
    weights = context.broadcast(fit(train, lexicon, frequency))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            symbols, sizes, base, known, others, rare, rare_n = [], [], [], [], [], [], []
            for _, tokens, size in _tokens(batch.column(1)):
                here, n, symbol = lexicon.value.find(tokens)
                ends = np.cumsum(size)
                logs = np.where(here, np.log10(n + 0.5), 0)
                symbols.append(symbol)
                sizes.append(size)
                known.append(np.add.reduceat(here & (n > 0), ends - size))
                base.append(np.add.reduceat(logs, ends - size))
                others.append(np.add.reduceat(np.where(symbol == OTHER, logs + lexicon.value.other_share, 0), ends - size))
                missing = np.append(0, np.cumsum(~here))
                words = tokens[~here]
                for a, b in zip(missing[ends - size].tolist(), missing[ends].tolist(), strict=True):
                    kinds, amount = np.unique(words[a:b], return_counts=True)
                    rare.append(kinds)
                    rare_n.append(amount)
            if not sizes:
                continue
            symbols, sizes, base, known, others = map(np.concatenate, (symbols, sizes, base, known, others))
            places = np.cumsum([0, *map(len, rare)], dtype=np.int32)
            modelled = recurrent.log_likelihoods(weights.value, symbols, sizes) / np.log(10)
            yield pa.record_batch(
                {
                    "row": row + np.arange(len(sizes)), "doc_id": batch.column(0), "held_out": batch.column(2), "n_tokens": sizes, "n_known": known.astype(np.int64),
                    "base": base, "score": modelled + others,
                    "words": pa.ListArray.from_arrays(places, np.concatenate(rare)), "amounts": pa.ListArray.from_arrays(places, np.concatenate(rare_n)),
                }
            )
            row += len(sizes)

    schema = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, words array<bigint>, amounts array<bigint>"
    scored = stored(named.select("doc_id", "text", "held_out").mapInArrow(score, schema), "scored-documents")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "amounts")).alias("rare")).select("row", F.col("rare.words").alias("word"), F.col("rare.amounts").alias("amount"))
    found = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("amount") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.sum(F.when(F.col("n").isNotNull(), F.col("amount")).otherwise(0)).alias("rare_known")
    )
    logs, more = F.coalesce("rare_logs", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    return scored.drop("words", "amounts").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"), (F.col("score") + logs).alias("score"),
    )


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(spark.read.parquet(table_path(tables_dir, "documents")))

"""Scoring of texts by a small network over pooled random-indexing word vectors.

Words and runs of punctuation are tokens, hashed to a fixed number of buckets.
Every bucket has a sparse random vector. A token's learned vector is the sum of the
random vectors of its neighbours in all training texts, so tokens that are used alike
get similar vectors. These are whole numbers, and their sum doesn't depend on how
Spark deals the texts.

A text is the mean of its tokens' vectors and their spread around it. A network with
one hidden layer turns this into a probability. It is trained on a bounded number of
labelled texts. Others that it hasn't seen then set the temperature by which its
output is divided, so that a probability of 0.7 is right in about seven cases of ten.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.cluster import widened
from marquee.session import share_code
from marquee.sources.tables import table_path

BUCKETS = 4096
WIDTH = 64
#: The bucket of words that follow themselves.
AGAIN = 0
#: Nonzero components of a random vector, half of them -1.
MARKS = 4
#: Neighbours on each side.
REACH = 2
#: Pieces in which sums travel between tasks.
PIECES = 32
#: Labelled texts that train the network and set its temperature, at most.
MOST_LABELLED = 20_000
HIDDEN = 32
STEPS = 3000
#: Score from which a text is predicted to have the label.
LEAST_SCORE = 0.7

_PUNCTUATION = texts.alphabet(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or b in texts.SPACES), fold_case=False)
_WORDS = texts.alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=False)


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Per bucket the places and signs of its random vector's nonzero components."""
    draw = np.random.default_rng(7)
    places = np.argsort(draw.random((BUCKETS, WIDTH)), axis=1)[:, :MARKS]
    return places, np.where(np.arange(MARKS) % 2, -1, 1)


def tokens(block: texts.Block) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all tokens in order, and the text that each is in.

    A word that follows itself is the token AGAIN, whatever word it is.
    """
    words, marks = texts.find_words(block, _WORDS), texts.find_words(block, _PUNCTUATION)
    hashes, owner = texts.fingerprints(block, words, _WORDS), words.text_of()
    bucket = hashes % np.uint64(BUCKETS - 1) + np.uint64(1)
    bucket[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])] = AGAIN
    others = texts.fingerprints(block, marks, _PUNCTUATION) % np.uint64(BUCKETS - 1) + np.uint64(1)
    order = np.argsort(np.concatenate([words.start, marks.start]), kind="stable")
    return np.concatenate([bucket, others])[order].astype(np.int64), np.concatenate([owner, marks.text_of()])[order]


def learn_vectors(docs: DataFrame, text: str) -> np.ndarray:
    """The vectors of all buckets, from every text; only this table of fixed size reaches the driver."""
    rows = BUCKETS // PIECES

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = random_vectors()
        total = np.zeros(BUCKETS * WIDTH, np.int64)
        for batch in batches:
            for block in texts.blocks(batch.column(0)):
                token, owner = tokens(block)
                for step in range(1, REACH + 1):
                    near = owner[step:] == owner[: len(owner) - step]
                    one, other = token[: len(token) - step][near], token[step:][near]
                    for own, neighbour in ((one, other), (other, one)):
                        for mark in range(MARKS):
                            total += signs[mark] * np.bincount(own * WIDTH + places[neighbour, mark], minlength=len(total))
        yield pa.record_batch({"piece": pa.array(range(PIECES), pa.int32()), "sums": pa.array([x.tobytes() for x in total.reshape(PIECES, -1)], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[piece] = total.get(piece, 0) + np.frombuffer(sums.as_buffer(), np.int64)
        yield pa.record_batch({"piece": pa.array(total, pa.int32()), "sums": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    kind = "piece int, sums binary"
    pieces = docs.select(text).mapInArrow(add_up, kind).repartition(PIECES, "piece").mapInArrow(merge, kind).toArrow().to_pylist()
    out = np.zeros((BUCKETS, WIDTH))
    for row in pieces:
        out[row["piece"] * rows : (row["piece"] + 1) * rows] = np.frombuffer(row["sums"], np.int64).reshape(rows, WIDTH)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)).astype(np.float32)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean of its tokens' vectors and the spread around it; zeros if it has no tokens."""
    out = np.zeros((len(column), 2 * WIDTH), np.float32)
    for block in texts.blocks(column):
        token, owner = tokens(block)
        ends = np.searchsorted(owner, np.arange(len(block) + 1))
        for i in np.flatnonzero(np.diff(ends)):
            kind, n = np.unique(token[ends[i] : ends[i + 1]], return_counts=True)
            share, own = (n / n.sum()).astype(np.float32), vectors[kind]
            mean = share @ own
            out[block.first + i] = np.concatenate([mean, np.sqrt(np.maximum(share @ own**2 - mean**2, 0))])
    return out


@dataclass(frozen=True)
class Network:
    """Two layers of weights, the inputs' scale, and the temperature of the output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh((inputs - self.centre) / self.scale @ first + first_bias) @ second + second_bias

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(inputs) / self.temperature, -50, 50)))


def train(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the weights by gradient steps on small batches."""
    draw = np.random.default_rng(11)
    centre, scale = inputs.mean(0), inputs.std(0) + 1e-4
    inputs = (inputs - centre) / scale
    layers = [draw.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())]
    speed, size = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, STEPS + 1):
        some = draw.integers(0, len(inputs), 128)
        hidden = np.tanh(inputs[some] @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -50, 50))) - labels[some]) / len(some)
        back = error[:, None] * layers[2] * (1 - hidden**2)
        slopes = [inputs[some].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for k, slope in enumerate(slopes):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            size[k] = 0.999 * size[k] + 0.001 * slope**2
            layers[k] = layers[k] - 0.003 * (1 - step / STEPS) * speed[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.999**step)) + 1e-8)
    return Network(centre, scale, tuple(layers))


def calibrate(network: Network, inputs: np.ndarray, labels: np.ndarray) -> Network:
    """The network with the temperature under which the labels of texts that it hasn't seen are likeliest.

    One more text of each label is assumed to be wrong, so that few texts don't give certainty.
    """
    margins = network.margins(inputs)
    doubt = 1 / (len(labels) + 2)
    wanted = labels * (1 - 2 * doubt) + doubt

    def surprise(temperature: float) -> float:
        return (np.logaddexp(0, margins / temperature) - wanted * margins / temperature).sum()

    return Network(network.centre, network.scale, network.layers, float(min(np.geomspace(0.25, 16, 97), key=surprise)))


def fit(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, key: str, text: str, label: str, most: int) -> Network | None:
    """A network fitted to at most ``most`` labelled texts, a fifth of which set its temperature.

    These are taken in order of a hash of their keys. None if there are none.
    """
    order = F.xxhash64(key)
    chosen = labels.filter(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("wanted")).orderBy(order, key, "wanted").limit(most)
    known = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "wanted", order.alias("place"))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = pool(batch.column(0), vectors)
            yield pa.record_batch({"wanted": batch.column(1), "place": batch.column(2), "inputs": pa.array([x.tobytes() for x in inputs], pa.binary())})

    found = known.mapInArrow(pooled, "wanted double, place bigint, inputs binary").toArrow()
    if not len(found):
        return None
    found = found.sort_by([("place", "ascending"), ("inputs", "ascending"), ("wanted", "ascending")])
    inputs = np.frombuffer(b"".join(found["inputs"].to_pylist()), np.float32).reshape(len(found), -1).astype(float)
    wanted, unseen = found["wanted"].to_numpy(), np.arange(len(found)) % 5 == 4
    return calibrate(train(inputs[~unseen], wanted[~unseen]), inputs[unseen], wanted[unseen])


def score_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = MOST_LABELLED) -> DataFrame:
    """The documents with a column score: the probability that a text has the label 1.

    Word vectors are learnt from all texts, labels only from the rows of ``labels``,
    of which at most ``most`` are used. Nothing but the text enters a score, so equal
    texts have equal scores. Null and empty texts, and those of white space alone, all
    score as a text without tokens. Without labelled texts every score is 0.5.
    A column score that the documents already have is replaced.
    """
    share_code(docs.sparkSession)
    docs = docs.drop("score")
    vectors = learn_vectors(docs, text)
    network = fit(docs, labels, vectors, key, text, label, most)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.scores(pool(batch.column(text), vectors)) if network else np.full(len(batch), 0.5)
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    return docs.mapInArrow(score, widened(docs, "score", "double"))


def held_out(key: Column) -> Column:
    """Whether a document's label is kept from training: one in four, by the CRC-32 of its key."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the documents table for quality, learning from the labels that aren't held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).filter(~held_out(F.col("doc_id")))
    scored = score_texts(docs, labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))

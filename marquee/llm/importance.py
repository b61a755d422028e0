"""Drawing documents so that their words are distributed like those of a target collection.

Every run of up to ``longest`` words is a feature, and features are hashed to a fixed
number of buckets. A bucket's gain is how much more frequent it is in the target than
in the documents. A document's weight is the sum of its features' gains, looked up
in one array. With random noise added, the highest scores are a sample in which
documents are drawn by their weight, without replacement.

The cutoff is found without sorting all scores. A quantile sketch brackets it. Exact
counts of the scores above and inside the bracket show whether it holds the cutoff,
and the bracket is widened until it does. Then only its rows are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.cluster import free_name, numbered, stored, widened
from marquee.session import share_code
from marquee.sources.tables import table_path

BUCKETS = 10_000
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Gains and noise are whole numbers, in thousandths.
UNIT = 1000
#: The sketch's rank error is one part in this many.
ACCURACY = 10_000
#: Words of more bytes are hashed one by one.
LONG_WORD = 64

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, np.uint32(0xEDB88320) ^ (_CRC >> 1), _CRC >> 1)


def extend_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of earlier bytes continued over data[start[i]:end[i]], for all i at once."""
    order = np.argsort(start - end, kind="stable")
    start, size, state = start[order], (end - start)[order], ~crc[order]
    long = int(np.searchsorted(-size, -LONG_WORD, "left"))
    for i in range(long):
        state[i] = ~np.uint32(zlib.crc32(data[start[i] : start[i] + size[i]].tobytes(), int(~state[i])))
    for k in range(int(size[long:].max(initial=0))):
        own = slice(long, int(np.searchsorted(-size, -k, "left")))
        state[own] = _CRC[(state[own] ^ data[start[own] + k]) & 255] ^ (state[own] >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~state
    return out


def features(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block its first text, every feature's text and bucket, and the texts' numbers of words."""
    space = np.full(1, 32, np.uint8)
    for block in texts.blocks(column):
        words = texts.find_words(block, texts.ALPHANUMERIC)
        data = np.append(texts.ALPHANUMERIC.folded[block.data], space)
        owner, crc = words.text_of(), np.zeros(len(words), np.uint32)
        owners, hashes = [], []
        for more in range(longest):
            first = np.arange(max(len(words) - more, 0))
            first = first[owner[first] == owner[first + more]]
            if more:
                crc[first] = extend_crc(crc[first], data, np.full(len(first), len(data) - 1), np.full(len(first), len(data)))
            crc[first] = extend_crc(crc[first], data, words.start[first + more], words.end[first + more])
            owners.append(owner[first])
            hashes.append(crc[first] % np.uint32(buckets))
        yield block.first, np.concatenate(owners), np.concatenate(hashes).astype(np.int64), np.diff(words.first)


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Only the buckets' sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found, _ in features(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    sums = docs.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's share in the target to that in the source, one feature added to each bucket."""
    size, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(UNIT * math.log((t + 1.0) * (all_source + size) / ((s + 1.0) * (all_target + size)))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weighed(docs: DataFrame, target: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """The documents with a column of type struct<features, words, weight>; a null text has none and weighs 0."""
    share_code(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    name = free_name(docs, "importance")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, len(batch)), np.int64)
            for first, owner, found, n_words in features(batch.column(text), longest, buckets):
                own = slice(first, first + len(n_words))
                out[0, own] = np.bincount(owner, minlength=len(n_words))
                out[1, own] = n_words
                np.add.at(out[2, own], owner, gains[found])
            yield batch.append_column(name, pa.StructArray.from_arrays([pa.array(x) for x in out], ["features", "words", "weight"]))

    return docs.mapInArrow(weigh, widened(docs, name, "struct<features:bigint,words:bigint,weight:bigint>"))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a key on every machine."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-UNIT * F.log(-F.log(uniform)))


def find_cutoff(scores: DataFrame, score: str, key: str, wanted: int) -> tuple[int, int | None] | None:
    """Score and key of the last row among the ``wanted`` highest scores; None if there are no such rows.

    Equal scores go by the smaller key.
    """
    total = scores.count()
    if not 0 < wanted <= total:
        return None
    reach = 4 / ACCURACY
    while True:
        share = 1 - wanted / total
        ends = [F.percentile_approx(score, F.lit(min(max(p, 0.0), 1.0)), ACCURACY) for p in (share - reach, share + reach)]
        low, high = scores.agg(*ends).first()
        low, high = (F.lit(True) if share - reach <= 0 else F.col(score) >= low), (F.lit(False) if share + reach >= 1 else F.col(score) > high)
        above, inside = scores.agg(F.count_if(high), F.count_if(low & ~high)).first()
        if above < wanted <= above + inside:
            break
        reach *= 8
    bracket = numbered(scores.filter(low & ~high).select(score, key), [F.desc(score), F.col(key).asc_nulls_first()], "rank")
    return tuple(bracket.filter(F.col("rank") == wanted - above).select(score, key).first())


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10, seed: int = 2024, longest: int = 1) -> DataFrame:
    """Every document's n_features, weight, score and rank; the rank is null for those that are not drawn.

    Of the documents with at least LEAST_WORDS words, ``percent`` in a hundred are drawn,
    rounded down: those with the highest scores, equal ones by the smaller key. Ranks
    count from 1 in this order. Null and empty texts have weight 0 and are never drawn.
    Rows that share a key share their noise, and are drawn together if they
    have the same text; so keys should be unique. Without documents the result is empty.
    """
    slim = weighed(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), target.select(F.col(text).alias("text")), longest=longest)
    scores = slim.select(F.col("key").alias(key), "importance.*").withColumn("score", F.col("weight") + noise(F.col(key), seed))
    scores = stored(scores, "importance")
    able = F.col("words") >= LEAST_WORDS
    cutoff = find_cutoff(scores.filter(able), "score", key, scores.filter(able).count() * percent // 100)
    drawn = F.lit(False)
    if cutoff:
        last = F.col(key).isNull() if cutoff[1] is None else F.coalesce(F.col(key) <= cutoff[1], F.lit(True))
        drawn = able & ((F.col("score") > cutoff[0]) | (F.col("score") == cutoff[0]) & last)
    ranked = numbered(scores.filter(drawn), [F.desc("score"), F.col(key).asc_nulls_first()], "rank")
    rest = scores.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(key, F.col("features").alias("n_features"), "weight", "score", "rank")


def run_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents table by its likeness to the benchmark texts."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return resample(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))

"""Mining of hard negatives: rows of another label that score just below an anchor's positives.

Scores are inner products. Vectors are searched in buckets of similar length.
Every bucket has one sorted list per coordinate. For an anchor and the lowest
score that still counts, a matching vector's value in a coordinate must lie in
a certain range. The lists of the anchor's largest coordinates are cut to these
ranges, and only vectors that are in all of them are scored. Buckets whose
longest vector is too short for the lowest score are skipped.

Ranges only exclude vectors that can't reach the score, so the result is exact.
The nearer the wanted scores are to the greatest possible ones, the more they
exclude.

Spark deals the rows to parts of bounded size and the anchors to blocks of
bounded size, and every block of anchors meets every part once. A label with very
many rows thus has many parts. Each pair of part and block keeps a few rows per
anchor, of which the best are taken in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.cluster import stored
from marquee.session import share_code

#: Vectors that a task searches at a time, and anchors that it searches for.
PART_ROWS = 8192
BLOCK_ANCHORS = 8192
#: Vectors of similar length that share one set of sorted lists.
BUCKET_ROWS = 2048
#: Anchors that are searched for together.
TOGETHER = 256
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4

_NONE = np.iinfo(np.int64).min
#: Whole numbers up to this size are exact as 64-bit floats.
_EXACT = float(1 << 53)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _width(vectors: pa.ChunkedArray) -> int:
    return int(np.diff(vectors.combine_chunks().offsets.to_numpy()).max(initial=0))


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    largest = np.abs(one.astype(float)).max(initial=0) * np.abs(other.astype(float)).max(initial=0)
    if largest * one.shape[1] < _EXACT:
        return (one.astype(float) @ other.T.astype(float)).astype(np.int64)
    return one @ other.T


@dataclass(frozen=True)
class Bucket:
    """Vectors of similar length. Per coordinate: the sorted values, and each vector's place among them."""

    rows: np.ndarray
    longest: float
    values: np.ndarray
    places: np.ndarray


def length_buckets(vectors: np.ndarray) -> Iterator[Bucket]:
    """The vectors in order of falling length, cut into buckets."""
    length = np.sqrt((vectors.astype(float) ** 2).sum(1))
    order = np.argsort(-length, kind="stable")
    for first in range(0, len(order), BUCKET_ROWS):
        rows = order[first : first + BUCKET_ROWS]
        unit = vectors[rows] / np.maximum(length[rows], 1e-300)[:, None]
        lists = np.argsort(unit, axis=0, kind="stable")
        places = np.empty(lists.shape[::-1], np.int32)
        np.put_along_axis(places, lists.T, np.arange(len(rows), dtype=np.int32)[None], 1)
        yield Bucket(rows, float(length[rows[0]]), np.take_along_axis(unit, lists, 0), places)


def candidates(bucket: Bucket, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which vectors of a bucket may score ``least`` or more, per anchor."""
    length = np.sqrt((anchors.astype(float) ** 2).sum(1))
    reach = length * bucket.longest
    able = np.ones((len(anchors), len(bucket.rows)), bool)
    able[(least > 0) & (reach * (1 + 1e-9) < least)] = False
    bounded = np.flatnonzero((least > 0) & (reach >= least))
    if not len(bounded):
        return able
    unit = anchors[bounded] / length[bounded, None]
    cosine = (least[bounded] / reach[bounded])[:, None]
    focus = np.argsort(-np.abs(unit), axis=1, kind="stable")[:, :FOCUS]
    value = np.take_along_axis(unit, focus, 1)
    spread = np.sqrt(np.maximum((1 - cosine**2) * (1 - value**2), 0)) + 1e-6
    low = np.where(-value >= cosine, -2, value * cosine - spread)
    high = np.where(value >= cosine, 2, value * cosine + spread)
    first, last = np.zeros(focus.shape, np.int32), np.zeros(focus.shape, np.int32)
    for coordinate in np.unique(focus):
        own = focus == coordinate
        first[own] = np.searchsorted(bucket.values[:, coordinate], low[own], "left")
        last[own] = np.searchsorted(bucket.values[:, coordinate], high[own], "right")
    for k in range(focus.shape[1]):
        places = bucket.places[focus[:, k]]
        able[bounded] &= (places >= first[:, k, None]) & (places < last[:, k, None])
    return able


class Best:
    """The ``most`` highest scores of every query so far; of equal scores, those with the smaller ids."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.query, self.score, self.row_id = (np.zeros(0, np.int64) for _ in range(3))
        #: The score that a further row must reach.
        self.least = np.full(queries, _NONE)

    def add(self, query: np.ndarray, scores: np.ndarray, able: np.ndarray, ids: np.ndarray) -> None:
        """Take in a matrix of scores whose lines belong to ``query`` and whose columns have ``ids``."""
        scores = np.where(able & (scores >= self.least[query, None]), scores, _NONE)
        if scores.shape[1] > self.most:
            line = np.flatnonzero((scores != _NONE).sum(1) > self.most)
            last = np.partition(scores[line], -self.most, axis=1)[:, -self.most]
            scores[line] = np.where(scores[line] >= last[:, None], scores[line], _NONE)
        line, column = np.nonzero(scores != _NONE)
        all_query = np.concatenate([self.query, query[line]])
        all_score = np.concatenate([self.score, scores[line, column]])
        all_ids = np.concatenate([self.row_id, ids[column]])
        order = np.lexsort((all_ids, -all_score, all_query))
        all_query = all_query[order]
        place = np.arange(len(order)) - np.searchsorted(all_query, all_query)
        order, kept = order[place < self.most], all_query[place < self.most]
        self.query, self.score, self.row_id = kept, all_score[order], all_ids[order]
        full = place[place < self.most] == self.most - 1
        self.least[kept[full]] = self.score[full]


def _search(rows: pa.Table, anchors: pa.Table, most: int, negatives: bool) -> pa.Table:
    """The best rows of one part for one block of anchors: anchor_id, positive_id, other_id, score.

    Positives have the anchor's label. Negatives have another one, and are
    searched for each of the anchor's positives, between its two bounds.
    """
    width = max(_width(rows["codes"]), _width(anchors["codes"]))
    vectors, wanted = _matrix(rows["codes"], width), _matrix(anchors["codes"], width)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    positives = anchors["positives"].combine_chunks()
    owner = np.repeat(np.arange(len(anchors)), np.diff(positives.offsets.to_numpy()))
    positive_ids, low, high = (positives.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("id", "low", "high"))
    best = Best(len(owner), most)
    best.least = np.maximum(best.least, low)
    for bucket in length_buckets(vectors):
        for first in range(0, len(anchors), TOGETHER):
            last = min(first + TOGETHER, len(anchors))
            queries = np.arange(np.searchsorted(owner, first), np.searchsorted(owner, last))
            least = np.full(last - first, np.iinfo(np.int64).max)
            np.minimum.at(least, owner[queries] - first, best.least[queries])
            able = candidates(bucket, wanted[first:last], least)
            if negatives:
                able &= labels[bucket.rows] != anchor_labels[first:last, None]
            else:
                able &= ids[bucket.rows] != anchor_ids[first:last, None]
            seen = able.any(0)
            found = bucket.rows[seen]
            scores = inner_products(wanted[first:last], vectors[found])
            line = owner[queries] - first
            for step in range(0, len(queries), TOGETHER):
                some = slice(step, step + TOGETHER)
                below = scores[line[some]] <= high[queries[some], None]
                best.add(queries[some], scores[line[some]], able[:, seen][line[some]] & below, ids[found])
    return pa.table({"anchor_id": anchor_ids[owner[best.query]], "positive_id": positive_ids[best.query], "other_id": best.row_id, "score": best.score})


def _shares(rows: int | Column, size: int) -> Column:
    return F.ceil((F.lit(rows) if isinstance(rows, int) else rows) / size)


def _matches(rows: DataFrame, anchors: DataFrame, keys: list[str], most: int, negatives: bool) -> DataFrame:
    """Search every part of the rows for every block of anchors, within equal ``keys``.

    Both tables tell in the columns parts and blocks how many there are.
    """

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its own shares, once for every share of the other side."""
        theirs = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other + "s") - 1))
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own + "s"))).withColumn(other, theirs).drop("parts", "blocks")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({k: pa.array([], pa.int64()) for k in ("anchor_id", "positive_id", "other_id", "score")})
        return _search(left, right, most, negatives)

    group = [*keys, "part", "block"]
    anchors = anchors.toDF(*anchors.columns)  # its own columns, as both sides stem from one table
    pairs = dealt(rows, "part", "block").groupBy(*group).cogroup(dealt(anchors, "block", "part").groupBy(*group))
    found = pairs.applyInArrow(search, "anchor_id bigint, positive_id bigint, other_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def coded(rows: DataFrame, id_column: str, vector: str, label: str, scale: int) -> DataFrame:
    """id, label and codes (components times ``scale``, rounded down) of the rows that can be compared."""
    usable = F.col(label).isNotNull() & F.col(id_column).isNotNull() & F.col(vector).isNotNull()
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    codes = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    row = F.struct(F.col(label).cast("long").alias("label"), codes.alias("codes"))
    return rows.filter(usable & finite).groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def mine(
    rows: DataFrame,
    anchor: str,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    An anchor is a row that meets the SQL condition ``anchor`` on its ``id`` or ``label``. Its positives are the
    ``positives`` best other rows of its label. Negatives have another label and
    score from ``least_percent`` to ``most_percent`` of the positive's score; the best
    ``negatives`` are returned. Equal scores go by the smaller id.

    Components are multiplied by ``scale`` and rounded down, so that scores are
    whole numbers and equal on every machine. Rows without id, label or vector,
    or with a null or non-finite component, take no part. Of rows with the same
    id, the one with the least label and vector counts. A shorter vector counts
    as one with zeros at its end. Anchors without positives, and positives without
    negatives, give no rows; an empty table gives none either.
    """
    share_code(rows.sparkSession)
    items = stored(coded(rows, id_column, vector, label, scale), "coded-vectors")
    is_anchor = F.expr(anchor)
    sizes = items.groupBy("label").agg(_shares(F.count("*"), PART_ROWS).alias("parts"), _shares(F.count_if(is_anchor), BLOCK_ANCHORS).alias("blocks"))
    peers = items.join(sizes.filter("blocks > 0"), "label")
    every = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(_NONE + 1).alias("low"), F.lit(-(_NONE + 1)).alias("high")))
    near = _matches(peers, peers.filter(is_anchor).withColumn("positives", every), ["label"], positives, negatives=False)
    near = stored(near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = F.ceil(F.col("positive_score") * least_percent / 100), F.floor(F.col("positive_score") * most_percent / 100)
    bounds = F.collect_list(F.struct(F.col("positive_id").alias("id"), low.alias("low"), high.alias("high")))
    wanted = items.join(near.groupBy(F.col("anchor_id").alias("id")).agg(bounds.alias("positives")), "id")
    grid = {"parts": _shares(items.count(), PART_ROWS), "blocks": _shares(items.filter(is_anchor).count(), BLOCK_ANCHORS)}
    far = _matches(items.withColumns(grid), wanted.withColumns(grid), [], negatives, negatives=True)
    return far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

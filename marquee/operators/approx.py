"""Bounded-error counting for catalogs too large to count exactly.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), merged
  partially on each partition;
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``);
* heavy hitters use mergeable Misra-Gries summaries: each partition keeps at
  most ``counters`` names with under-estimated counts, partitions are merged by
  summing per name. A name's estimate is never above its true count and at most
  N / (counters + 1) below it, where N is the number of counted rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.rankings import frequency_order, top_k
from marquee.session import share_code

DEFAULT_RSD = 0.01
DEFAULT_QUANTILE_ACCURACY = 10_000
DEFAULT_COUNTERS = 2_000


def approx_distinct(c: Column | str, rsd: float = DEFAULT_RSD) -> Column:
    """HyperLogLog++ estimate of the distinct non-NULL values of ``c``."""
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(
    df: DataFrame, value: Column, qs: tuple[float, ...], accuracy: int = DEFAULT_QUANTILE_ACCURACY
) -> DataFrame:
    """(q, estimate) rows; each estimate is a value of the data whose rank is within n/accuracy of q x n."""
    sketch = df.agg(F.percentile_approx(value, list(qs), accuracy).alias("_est"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_est").alias("est"))
    return sketch.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.est").alias("est"))


def _misra_gries(counts: pd.Series, counters: int) -> pd.Series:
    """Reduce a count vector to at most ``counters`` entries, subtracting the (counters+1)-th count."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def heavy_hitter_counts(df: DataFrame, col: str, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """(value, n_est) with under-estimated counts within N / (counters + 1) of the truth.

    Each partition folds its Arrow batches into one Misra-Gries summary of at
    most ``counters`` entries (vectorised with pandas), so the shuffle carries
    at most ``counters`` rows per partition whatever the data size or skew.
    NULL values are not counted.
    """
    share_code(df.sparkSession)
    schema = T.StructType([T.StructField(col, T.StringType()), T.StructField("n_est", T.LongType())])
    limit = 4 * counters

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch[col].value_counts(dropna=True), fill_value=0)
            if len(summary) > limit:
                summary = _misra_gries(summary, counters)
        summary = _misra_gries(summary, counters)
        yield pd.DataFrame({col: summary.index.astype(object), "n_est": summary.to_numpy(dtype="int64")})

    partial = df.select(F.col(col).cast("string").alias(col)).mapInPandas(summarize, schema)
    return partial.groupBy(col).agg(F.sum("n_est").alias("n_est"))


def approx_top_k(df: DataFrame, col: str, k: int, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """The k values with the largest Misra-Gries estimates, ranked from 1 (ties by value)."""
    est = heavy_hitter_counts(df, col, counters)
    return top_k(est, k, frequency_order("n_est", col))

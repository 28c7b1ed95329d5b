"""Approximate summaries and sampling of large edge tables.

Each summary keeps bounded state per task and merges partial states, so
its memory does not grow with the data:

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's percentile sketch (``percentile_approx``), whose
  answers are always values of the population;
* heavy hitters use Misra-Gries summaries of ``counters`` entries, built per
  task over Arrow batches and added up: every estimate undercounts its true
  count by at most N / (counters + 1) for N input rows;
* samples keep each row independently by a hash of its key and a seed, so the
  same seed gives the same rows whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A million-way hash space gives sampling fractions in steps of 1e-6.
SAMPLE_BUCKETS = 1_000_000


def approx_distinct(col: Column, rsd: float) -> Column:
    """HyperLogLog++ estimate of distinct values, as a double."""
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_distinct_total(df: DataFrame, column: str, groups: int = 64,
                          rsd: float = 0.01) -> DataFrame:
    """``(estimate)``: distinct values of ``column`` by stochastic averaging.

    Values are split into ``groups`` by a Murmur3 hash (independent of the
    xxHash64 inside HyperLogLog++), each group is estimated with small
    sketches, and the estimates are added: the relative error of the total
    is about ``rsd / sqrt(groups)``, and the groups merge in parallel.
    """
    group = F.pmod(F.hash(F.col(column)), F.lit(groups))
    per_group = df.groupBy(group.alias("_g")).agg(F.approx_count_distinct(column, rsd).alias("_e"))
    return per_group.agg(F.sum("_e").cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000,
                     name: str | None = None) -> DataFrame:
    """``(q, <name>)``: one row per quantile level, each answer a value of ``col``.

    The rank error of each answer is at most 1 / ``accuracy``.
    """
    name = name or col
    levels = F.array(*[F.lit(float(q)) for q in qs])
    answers = df.agg(F.percentile_approx(col, levels, accuracy).alias("v"))
    return answers.select(F.posexplode("v").alias("i", name)).select(
        F.element_at(levels, F.col("i") + 1).alias("q"), name)


def _misra_gries(column: str, counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch[column].value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"item": summary.index.astype(object),
                            "count": summary.to_numpy(dtype="int64")})
    return summarize


def heavy_hitters(df: DataFrame, column: str, k: int, counters: int = 2_000) -> DataFrame:
    """``(item, est)``: the ``k`` items with the largest estimated counts.

    Each task folds its rows, one Arrow batch at a time, into a Misra-Gries
    summary of at most ``counters`` entries; the summaries are then added per
    item. Estimates are at most N / (counters + 1) below the true counts.
    """
    dtype = df.schema[column].dataType.simpleString()
    parts = df.select(column).mapInPandas(_misra_gries(column, counters),
                                          f"item {dtype}, count bigint")
    est = parts.groupBy("item").agg(F.sum("count").cast("bigint").alias("est"))
    return est.orderBy(F.desc("est"), F.asc("item")).limit(k)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of ``key`` and ``seed``."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SAMPLE_BUCKETS))
    return df.where(bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS))))

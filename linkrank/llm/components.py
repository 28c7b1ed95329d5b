"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.settle import settle


def _to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every vertex to the least vertex around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    near = both.join(least, "a")
    if upward:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (near.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionAll(least.select("a", F.col("least").alias("b"))).where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``a, b`` links in; each vertex ``a`` with the least vertex ``b`` of its component out.

    The least vertex itself has no row. Rounds grow with the logarithm of the
    component size; each is written, and the loop ends when nothing changes.
    """
    state = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    mark = F.struct(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 16)))
    before, now = None, state.agg(mark).first()[0]
    while now != before:
        state = settle(_to_least(_to_least(state, upward=True), upward=False))
        before, now = now, state.agg(mark).first()[0]
    return state

"""Approximate profiles and samples of the dump graph, for dashboards and trials at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph, sketches
from linkrank.plans import dump
from linkrank.sources import triples


def approx_distinct_vertices(spark: SparkSession, base: str) -> DataFrame:
    """``(vertices)``: estimated number of ids that are a source or target of an edge.

    Copies of a line name the same ids, so no de-duplication is needed.
    """
    e = dump.raw_edges(spark, base)
    ids = e.select(F.explode(F.array("src", "dst")).alias("id"))
    return sketches.approx_distinct_total(ids, "id").withColumnRenamed("estimate", "vertices")


def approx_distinct_per_dump(spark: SparkSession, base: str) -> DataFrame:
    """``(dump_id, sources, targets)``: estimated distinct linking and linked vertices."""
    e = dump.raw_edges(spark, base, keep=("dump_id",))
    return e.groupBy("dump_id").agg(sketches.approx_distinct(F.col("src"), 0.01).alias("sources"),
                                    sketches.approx_distinct(F.col("dst"), 0.01).alias("targets"))


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_in_degree_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """``(q, in_deg)`` for q in 0.5, 0.9, 0.99, 0.999 over the linked vertices."""
    deg = graph.in_degrees(dump.edges(spark, base))
    return sketches.approx_quantiles(deg, "in_deg", QUANTILES)


def approx_rank_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """``(q, rank)`` for q in 0.5, 0.9, 0.99 over the final bag-mode ranks."""
    return sketches.approx_quantiles(dump.rank_bag(spark, base), "rank", QUANTILES[:3])


def approx_top_targets(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """``(id, est_in_deg)``: the most-linked vertices from bounded-memory summaries."""
    top = sketches.heavy_hitters(dump.edges(spark, base), "dst", k)
    return top.select(F.col("item").alias("id"), F.col("est").alias("est_in_deg"))


def sample_edges(spark: SparkSession, base: str, fraction: float = 0.01,
                 seed: int = 42) -> DataFrame:
    """A reproducible sample of the dump's edges: each line kept with probability ``fraction``.

    The choice is made per line id before copies are removed, so the removal
    only shuffles the sampled lines.
    """
    lines = triples.extract_edges(dump.lines(spark, base), "drop", dedupe=False)
    return triples.dedupe_lines(sketches.hash_sample(lines, "line_id", fraction, seed))

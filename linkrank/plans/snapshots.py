"""Monthly link snapshots: merging, differences and rank movement.

The snapshots are the English ``links`` dumps of the catalog, in
``snapshot_at`` order. The catalog is a handful of rows that does not grow
with the data, so it is broadcast wherever it meets the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import rank
from linkrank.plans import dump
from linkrank.sinks import files
from linkrank.sources.triples import read_table


def snapshot_catalog(spark: SparkSession, base: str, source: str = "links",
                     lang: str = "en") -> DataFrame:
    """``(dump_id, snapshot_at, seq)``: the snapshots, numbered 1.. in time order."""
    dumps = read_table(spark, base, "dumps")
    snaps = dumps.where((F.col("source") == source) & (F.col("lang") == lang))
    return snaps.select("dump_id", "snapshot_at",
                        F.row_number().over(Window.orderBy("snapshot_at", "dump_id")).alias("seq"))


def snapshot_links(spark: SparkSession, base: str) -> DataFrame:
    """``(dump_id, seq, src, dst, n)``: each snapshot's distinct links and their counts."""
    cat = snapshot_catalog(spark, base)
    e = dump.edges(spark, base, keep=("dump_id",))
    return (e.join(F.broadcast(cat.select("dump_id", "seq")), "dump_id")
            .groupBy("dump_id", "seq", "src", "dst").agg(F.count(F.lit(1)).alias("n")))


def current_links(spark: SparkSession, base: str) -> DataFrame:
    """``(src, dst, n, dump_id)``: snapshots applied in order as upserts keyed by source.

    Each source keeps the links of the latest snapshot that has any link from
    it; older links of that source are replaced, not merged.
    """
    links = snapshot_links(spark, base)
    latest = links.groupBy("src").agg(F.max("seq").alias("seq"))
    return links.join(latest, ["src", "seq"]).select("src", "dst", "n", "dump_id")


def link_snapshot_current(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The current links (see :func:`current_links`), written to the table ``output``."""
    return files.write_table(current_links(spark, base), output, "current-links")


def link_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """``(old_dump_id, new_dump_id, src, dst, change)`` between consecutive snapshots.

    Each link of snapshot i counts as the new side of step (i-1 -> i) and the
    old side of step (i -> i+1); one aggregation per (step, link) then finds
    the links present on one side only. No snapshot is joined to another.
    """
    cat = snapshot_catalog(spark, base)
    last = cat.agg(F.max("seq")).scalar()
    links = snapshot_links(spark, base).select("seq", "src", "dst")
    sides = F.array(F.struct(F.col("seq").alias("step"), F.lit("new").alias("side")),
                    F.struct((F.col("seq") + 1).alias("step"), F.lit("old").alias("side")))
    steps = (links.select("src", "dst", F.explode(sides).alias("x"))
             .select("src", "dst", F.col("x.step").alias("step"), F.col("x.side").alias("side"))
             .where((F.col("step") >= 2) & (F.col("step") <= last)))
    one_sided = (steps.groupBy("step", "src", "dst")
                 .agg(F.count(F.lit(1)).alias("sides"), F.max("side").alias("side"))
                 .where(F.col("sides") == 1))
    ids = cat.select("seq", "dump_id")
    old_ids = ids.select((F.col("seq") + 1).alias("step"), F.col("dump_id").alias("old_dump_id"))
    new_ids = ids.select(F.col("seq").alias("step"), F.col("dump_id").alias("new_dump_id"))
    return (one_sided.join(F.broadcast(old_ids), "step").join(F.broadcast(new_ids), "step")
            .select("old_dump_id", "new_dump_id", "src", "dst",
                    F.when(F.col("side") == "new", "added").otherwise("removed").alias("change")))


def rank_change_between_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """``(id, rank_old, rank_new, delta)`` between the two latest snapshots' bag ranks."""
    cat = snapshot_catalog(spark, base)
    last = cat.agg(F.max("seq")).scalar()
    pair = cat.where(F.col("seq") >= last - 1).select("dump_id", "seq")
    e = (dump.raw_edges(spark, base, keep=("dump_id",))
         .join(F.broadcast(pair), "dump_id").select("line_id", "seq", "src", "dst"))
    ranks = rank.pagerank(e, by=("seq",), dedupe_on="line_id")
    moved = ranks.groupBy("id").agg(
        F.max(F.when(F.col("seq") == last - 1, F.col("rank"))).alias("rank_old"),
        F.max(F.when(F.col("seq") == last, F.col("rank"))).alias("rank_new"))
    return moved.withColumn("delta", F.col("rank_new") - F.col("rank_old"))

"""Monte Carlo estimate of normalised PageRank by simulated random walks.

``walks_per_vertex`` walks start at every vertex. At each position a walk
stops with probability ``1 - damping``; otherwise it follows an out-edge
chosen uniformly among the source's edges (repeated links count as often as
they occur), and from a vertex without out-edges it jumps to a uniformly
chosen vertex. Every position a walk occupies counts as a visit; with W walks
in all, ``rank(v) = (1 - damping) * visits(v) / W`` estimates the textbook
PageRank (Avrachenkov et al., 2007, "complete path" estimator).

Walkers at one vertex differ in nothing but their number, so a step keeps one row
per occupied vertex with its count of walkers: they draw where they stand and only
the counts per chosen edge are shuffled, at most one row per edge however many
walks there are. All choices come from hashes of (vertex, number, step, seed), so the same
seed gives the same rows. Edges are numbered 0..E-1 after a range sort by source;
a walker at source u with draw x goes to edge ``first(u) + x mod deg(u)``. The walkers that
leave a hub therefore spread over that hub's many edge numbers instead of meeting
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.rank import RankGraph, materialize


def _number(df: DataFrame, order: list[str], name: str, partitions: int) -> DataFrame:
    """Number rows 0..n-1 in ``order`` without gathering them in one task.

    A range sort spreads the rows (a hot key's rows too, since the order
    includes a tie-breaker); each row's number is its position in its
    partition plus the sizes of the partitions before it (one small row per
    partition). The numbering is checkpointed, so it never changes.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    tagged = materialize(ranged.select(
        "*", part.alias("_part"),
        (F.monotonically_increasing_id() - part.cast("bigint") * F.lit(1 << 33)).alias("_pos")),
        partitions)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + F.col("_pos"))
            .drop("_part", "_pos", "_off"))


#: Walkers of one vertex that draw in one task.
PIECE_WALKERS = 1_000_000


def _draw(*drawn_by: Column | int) -> Column:
    """A uniform draw in [0, 2^62) from a hash of its arguments."""
    return F.abs(F.xxhash64(*[c if isinstance(c, Column) else F.lit(c) for c in drawn_by]) % F.lit(1 << 62))


def _walkers(at: DataFrame, most: int, partitions: int, piece_walkers: int = PIECE_WALKERS) -> DataFrame:
    """``(vid, first, deg, walker)``: one row per walker of ``at`` (``vid, first, deg, n``), numbered per vertex.

    ``most`` is the largest ``n``; a vertex with more than ``piece_walkers`` is dealt over tasks.
    """
    pieces = at.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / piece_walkers))).alias("_piece"))
    if most > piece_walkers:
        pieces = pieces.repartition(partitions, "vid", "_piece")
    start = F.col("_piece") * F.lit(piece_walkers)
    end = F.least(F.col("n"), start + F.lit(piece_walkers)) - 1
    return pieces.select("vid", "first", "deg", F.explode(F.sequence(start, end)).alias("walker"))


def _laid_out(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """``df`` cached in hash partitions of ``key``, sorted, so that joins on it move none of its rows."""
    kept = df.repartition(partitions, key).sortWithinPartitions(key).persist()
    kept.count()
    return kept


def random_walk_rank(g: RankGraph, walks_per_vertex: int = 100, seed: int = 1,
                     damping: float = 0.85) -> DataFrame:
    """``(*v, rank)``: random-walk estimates for every visited vertex."""
    v = g.v
    links = g.cold.select(*g.s, *g.d, "n")
    if g.hot is not None:
        links = links.unionByName(g.hot.select(*g.s, *g.d, "n"))
    # One row per edge of the bag, numbered in source order.
    bag = links.select(*g.s, *g.d, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy"))
    edges = _number(bag, [*g.s, *g.d, "_copy"], "eid", g.partitions)
    per_src = edges.groupBy(*g.s).agg(F.min("eid").alias("first"),
                                      F.count(F.lit(1)).alias("deg"))
    vertices = (links.select(*[F.col(a).alias(b) for a, b in zip(g.s, v)])
                .unionByName(links.select(*[F.col(a).alias(b) for a, b in zip(g.d, v)]))
                .distinct())
    info = vertices.join(per_src.select(*[F.col(a).alias(b) for a, b in zip(g.s, v)],
                                        "first", "deg"), v, "left")
    names = materialize(_number(info, v, "vid", g.partitions).fillna(0, ["deg", "first"]), g.partitions)
    n_vertices = names.count()
    n_edges = edges.count()
    nodes = _laid_out(names.select("vid", "first", "deg"), "vid", g.partitions)
    # Where each edge leads. A jump from a sink to vertex i has the number E + i.
    ends = _laid_out(edges.select("eid", *[F.col(a).alias(b) for a, b in zip(g.d, v)])
                     .join(names, v).select("eid", "vid"), "eid", g.partitions)
    at = nodes.withColumn("n", F.lit(walks_per_vertex).cast("bigint"))
    visits, most, step = [at.select("vid", "n")], walks_per_vertex, 0
    stop_below = int(round((1.0 - damping) * (1 << 62)))
    while most:
        step += 1
        coin, pick = (_draw(F.col("vid"), F.col("walker"), step, seed, salt) for salt in (0, 1))
        target = F.when(F.col("deg") > 0, F.col("first") + pick % F.col("deg")).otherwise(
            F.lit(n_edges) + pick % F.lit(n_vertices))
        gone = (_walkers(at, most, g.partitions).where(coin >= F.lit(stop_below))
                .groupBy(target.alias("eid")).agg(F.count(F.lit(1)).alias("n")))
        arrived = (ends.hint("merge").join(gone, "eid", "right")
                   .groupBy(F.coalesce("vid", F.col("eid") - F.lit(n_edges)).alias("vid")).agg(F.sum("n").alias("n")))
        at = materialize(nodes.hint("merge").join(arrived, "vid"), g.partitions)
        most = at.agg(F.max("n")).first()[0]
        visits.append(at.select("vid", "n"))
    nodes.unpersist()
    ends.unpersist()
    total = visits[0]
    for part in visits[1:]:
        total = total.unionByName(part)
    walks = n_vertices * walks_per_vertex
    return (total.groupBy("vid").agg(F.sum("n").alias("visits")).join(names, "vid")
            .select(*v, (F.lit(1.0 - damping) * F.col("visits") / F.lit(float(walks))).alias("rank")))

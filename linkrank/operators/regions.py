"""The shape of a directed graph: its largest mutually linked core and what lies around it.

A vertex is in the core if links lead from it to every other core vertex and
back. Most link graphs have one large core, and it holds their busiest vertex,
so the search starts there: what links lead to from it, cut with what they lead
back from, is its core. Only where the rest of the graph still has room for a
larger one does the search go on, for all remaining cores at once.

Reach spreads from the newest vertices only, over the cached link table of
:mod:`linkrank.operators.rank`, so a step moves no links. The steps follow the
longest shortest path, not the number of vertices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import rank
from linkrank.operators.rank import RankGraph, contributions, hub_ranks, materialize
from linkrank.operators.spread import join_spread
from linkrank.operators.traverse import undirected

#: A pass that removes dead ends must remove this share of the links to be worth another.
WORTH_TRIMMING = 0.05
#: Steps whose results are kept apart before they are put together.
MOST_LEVELS = 8


def _offers(g: RankGraph, values: DataFrame) -> DataFrame:
    """``(id, value)``: the greatest value that links bring to each vertex from ``values``."""
    keyed = values.select(F.col("id").alias(g.v[0]), F.col("value").alias("rank"))
    return (contributions(g, keyed, hub_ranks(g, keyed), message=F.col("rank"))
            .groupBy(F.col(g.d[0]).alias("id")).agg(F.max("c").alias("value")))


def reached(g: RankGraph, start: DataFrame) -> DataFrame:
    """``(id)``: the ``start`` vertices and all that the links of ``g`` lead to from them."""
    new = materialize(start.select("id", F.lit(1).alias("value")), g.partitions)
    levels = [new]
    while not new.isEmpty():
        new = materialize(_offers(g, new).join(reduce(DataFrame.unionByName, levels), "id", "left_anti"), g.partitions)
        levels.append(new)
        if len(levels) > MOST_LEVELS:
            levels = [materialize(reduce(DataFrame.unionByName, levels), g.partitions)]
    return reduce(DataFrame.unionByName, levels).select("id")


def greatest_reaching(links: DataFrame) -> DataFrame:
    """``(id, value)``: for each end of ``links``, the greatest id from which links lead to it, itself included."""
    g = rank.prepare(links, distinct=True)
    new = materialize(_ends(links).withColumn("value", F.col("id")), g.partitions)
    levels = [new]
    greatest = lambda: reduce(DataFrame.unionByName, levels).groupBy("id").agg(F.max("value").alias("value"))
    while not new.isEmpty():
        offers = _offers(g, new).withColumnRenamed("value", "offer")
        new = materialize(offers.join(greatest(), "id").where(F.col("offer") > F.col("value"))
                          .select("id", F.col("offer").alias("value")), g.partitions)
        levels.append(new)
        if len(levels) > MOST_LEVELS:
            levels = [materialize(greatest(), g.partitions)]
    g.release()
    return materialize(greatest(), g.partitions)


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def _reversed(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _within(links: DataFrame, parts: DataFrame) -> DataFrame:
    """The links whose two ends have the same ``part``. Ends that ``parts`` does not list belong to none."""
    out = links
    for end in ("src", "dst"):
        uses = links.groupBy(end).agg(F.count(F.lit(1)).alias("n"))
        out = join_spread(out, parts.select(F.col("id").alias(end), F.col("part").alias(f"{end}_part")), end, uses)
    return out.where(F.col("src_part") == F.col("dst_part")).select("src", "dst")


def _trimmed(links: DataFrame) -> tuple[DataFrame, int]:
    """Links without those of vertices that nothing leads to or from: such a vertex is a core of its own.

    Returns the remaining links and how many vertices they have.
    """
    links = materialize(links)
    before = links.count()
    while before:
        kept = links
        for end, other in (("src", "dst"), ("dst", "src")):
            alive = links.groupBy(F.col(other).alias(end)).agg(F.lit(True).alias("alive"))
            uses = links.groupBy(end).agg(F.count(F.lit(1)).alias("n"))
            kept = join_spread(kept, alive, end, uses).select("src", "dst")
        links = materialize(kept)
        after = links.count()
        if before - after <= WORTH_TRIMMING * before:
            break
        before = after
    return links, _ends(links).count()


def largest_core(links: DataFrame, vertices: DataFrame, forth: RankGraph,
                 back: RankGraph) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The largest set of vertices that can all reach each other, all that it leads to, and all that leads to it.

    Each is a table of ``id`` and includes the set. Of equally large sets it is the one with the smallest id. ``links`` holds
    distinct ``(src, dst)`` without self-loops, ``forth`` and ``back`` the same
    links prepared in both directions, ``vertices`` every integer ``id``.
    """
    core = materialize(vertices.agg(F.min("id").alias("id")).where("id is not null"))
    size, least = core.count(), core.agg(F.min("id")).first()[0]
    degrees = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")).join(
        links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("m")), "id")
    busiest = materialize(degrees.orderBy(F.desc(F.col("n").cast("double") * F.col("m")), "id").limit(1).select("id"))
    if busiest.isEmpty():
        return core, core, core
    ahead, behind = reached(forth, busiest), reached(back, busiest)
    found = materialize(ahead.join(behind, "id"))
    n, smallest = found.agg(F.count(F.lit(1)), F.min("id")).first()
    if (-n, smallest) < (-size, least):
        core, size, least = found, n, smallest
    # Any other core lies wholly ahead of this one, wholly behind it, or apart from both.
    side = (vertices.select("id").distinct().join(ahead.withColumn("a", F.lit(1)), "id", "left")
            .join(behind.withColumn("b", F.lit(2)), "id", "left")
            .select("id", (F.coalesce("a", F.lit(0)) + F.coalesce("b", F.lit(0))).alias("part")))
    rest, room = _trimmed(_within(links, materialize(side.where("part < 3"))))
    while room >= size:
        # The greatest id that reaches a vertex is the same throughout a core.
        parts = greatest_reaching(rest).withColumnRenamed("value", "part")
        rest = materialize(_within(rest, parts))
        tops = parts.where("id = part").select("id")
        g = rank.prepare(_reversed(rest), distinct=True)
        members = reached(g, tops)
        g.release()
        cores = parts.join(members, "id").groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
        best = cores.orderBy(F.desc("n"), "least").first()
        if (-best["n"], best["least"]) < (-size, least):
            size, least = best["n"], best["least"]
            core = materialize(parts.where(F.col("part") == best["part"]).join(members, "id").select("id"))
        rest, room = _trimmed(_within(rest, materialize(parts.join(members, "id", "left_anti"))))
    if core is found:  # a core leads to whatever any of its vertices leads to
        return core, ahead, behind
    return core, reached(forth, core), reached(back, core)


def bow_tie(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, region)`` of every vertex, by where it lies from the largest core.

    ``core``; ``in``: leads to the core; ``out``: the core leads to it; ``side``:
    joined to the core only if directions are ignored; ``apart``: all others.
    ``links`` holds integer ``(src, dst)``; repeats and self-loops change nothing.
    """
    links = materialize(links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    vertices = materialize(vertices.select("id").distinct())
    forth, back = (rank.prepare(way, distinct=True) for way in (links, _reversed(links)))
    core, out, into = largest_core(links, vertices, forth, back)
    both = rank.prepare(undirected(links), distinct=True)
    joined = reached(both, out.unionByName(into).distinct())
    for g in (forth, back, both):
        g.release()
    first = None
    for place, (name, ids) in enumerate((("core", core), ("in", into), ("out", out), ("side", joined), ("apart", vertices))):
        part = ids.select("id", F.struct(F.lit(place).alias("place"), F.lit(name).alias("region")).alias("region"))
        first = part if first is None else first.unionByName(part)
    return first.groupBy("id").agg(F.min("region")["region"].alias("region"))

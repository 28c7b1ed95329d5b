"""Tables derived from an edge table ``(src, dst, ...)``.

Each function is a short DataFrame plan. Counting is done with partial
(map-side) aggregation, so a hub with a large share of all links does not
overload one task: only its already-summed counts meet in one place. Joins
of edges back to a per-source aggregate deal a hub's edges over several tasks
(:mod:`linkrank.operators.spread`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.keys import bucket_of
from linkrank.operators.spread import PIECE_ROWS, join_spread


def distinct_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst)``: each directed link once."""
    return edges.select("src", "dst").distinct()


def edge_multiplicity(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, src, dst, n)``: how many edges give each directed link."""
    return edges.groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("n"))


def adjacency(edges: DataFrame, distinct: bool = False) -> DataFrame:
    """``(src, links)``: one row per source with its targets.

    With ``distinct`` each target is listed once. Element order is not defined.
    The list of a source is one row, so a hub's row is as long as its
    out-degree; the rank loop itself never builds these lists.
    """
    if distinct:
        pairs = distinct_edges(edges)
        return pairs.groupBy("src").agg(F.collect_list("dst").alias("links"))
    return edges.groupBy("src").agg(F.collect_list("dst").alias("links"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(src, deg, deg_distinct)``: out-edges counting repeats, and distinct targets."""
    return (edge_multiplicity(edges)
            .groupBy("src")
            .agg(F.sum("n").cast("bigint").alias("deg"),
                 F.count(F.lit(1)).alias("deg_distinct")))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_deg, sources)``: in-edges counting repeats, and distinct sources."""
    return (edge_multiplicity(edges)
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum("n").cast("bigint").alias("in_deg"),
                 F.count(F.lit(1)).alias("sources")))


def initial_ranks(edges: DataFrame) -> DataFrame:
    """``(id, rank)``: round zero, every source at 1.0."""
    return edges.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0))


def edge_contributions(edges: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``(line_id, src, dst, contrib)``: each edge's first-round share 1 / deg(src)."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    return (join_spread(edges, deg, "src", deg, piece_rows=piece_rows)
            .select("line_id", "src", "dst", (F.lit(1.0) / F.col("n")).alias("contrib")))


def round_one_totals(edges: DataFrame, damping: float = 0.85, reset: float = 0.15,
                     piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``(id, total, rank)``: summed first-round contributions per target, and the damped rank."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    weighted = join_spread(edge_multiplicity(edges).withColumnRenamed("n", "times"), deg, "src", deg,
                           piece_rows=piece_rows)
    return (weighted.groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("times") / F.col("n")).alias("total"))
            .withColumn("rank", F.col("total") * F.lit(damping) + F.lit(reset)))


def self_loops(edges: DataFrame) -> DataFrame:
    """``(id, loops, deg)``: vertices linking to themselves, with loop count and out-degree."""
    per_src = (edges.groupBy("src")
               .agg(F.count_if(F.col("src") == F.col("dst")).alias("loops"),
                    F.count(F.lit(1)).alias("deg")))
    return per_src.where(F.col("loops") > 0).select(F.col("src").alias("id"), "loops", "deg")


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b, n_ab, n_ba)``: vertex pairs a < b linked both ways.

    One aggregation keyed by the unordered pair: no self-join, no pair
    enumeration.
    """
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(lo.alias("a"), hi.alias("b"))
            .agg(F.count_if(F.col("src") < F.col("dst")).alias("n_ab"),
                 F.count_if(F.col("src") > F.col("dst")).alias("n_ba"))
            .where((F.col("n_ab") > 0) & (F.col("n_ba") > 0)))


def sink_vertices(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Ranked vertices that are the source of no edge."""
    sources = edges.select(F.col("src").alias("id")).distinct()
    return ranks.join(sources, "id", "left_anti")


def unreached_sources(edges: DataFrame) -> DataFrame:
    """``(id, out_deg)``: sources that no edge points to."""
    targets = edges.select(F.col("dst").alias("id")).distinct()
    deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_deg"))
    return deg.join(targets, "id", "left_anti")


def out_degree_histogram(edges: DataFrame) -> DataFrame:
    """``(deg, vertices)``: how many sources have each out-degree."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    return deg.groupBy("deg").agg(F.count(F.lit(1)).alias("vertices"))


def top_k(df: DataFrame, k: int, order: list, positive: str | None = None) -> DataFrame:
    """The ``k`` first rows by ``order``, numbered ``position`` from 1.

    Planned as a bounded top-k (each partition keeps k rows, one task merges
    them), so no full sort happens.
    """
    if positive:
        df = df.where(F.col(positive) > 0)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, k: int, group: list[str], order: list,
                    positive: str | None = None) -> DataFrame:
    """The ``k`` first rows of each group by ``order``, numbered ``position``.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a group holding a third of the rows still ships only k
    rows per partition.
    """
    if positive:
        df = df.where(F.col(positive) > 0)
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k))


def hub_share(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(position, src, edges, share)``: the k sources with most out-edges."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("edges"))
    total = edges.select(F.count(F.lit(1))).scalar()
    top = top_k(deg, k, [F.desc("edges"), F.asc("src")])
    return top.select("position", "src", "edges",
                      (F.col("edges") / total).alias("share"))


def bucket_sizes(edges: DataFrame, n: int = 8) -> DataFrame:
    """``(bucket, edges, sources)``: how edges and sources spread over n hash buckets.

    The bucket of a source is the partition ``repartition(n, "src")`` sends
    it to, so this previews the layout of the partitioned rank jobs.
    """
    per_src = edges.groupBy("src").agg(F.count(F.lit(1)).alias("edges"))
    return (per_src.groupBy(bucket_of(F.col("src"), n).alias("bucket"))
            .agg(F.sum("edges").cast("bigint").alias("edges"),
                 F.count(F.lit(1)).alias("sources")))


def with_bucket(df: DataFrame, key: str, n: int, name: str = "bucket") -> DataFrame:
    """Tag each row with the hash bucket in [0, n) of its ``key``."""
    return df.withColumn(name, bucket_of(F.col(key), n))


def partition_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Place all rows with one ``key`` in one of ``n`` partitions."""
    return df.repartition(n, key)


def copartition(edges: DataFrame, ranks: DataFrame, n: int,
                edge_key: str = "src", rank_key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Give both join inputs the same hash layout over ``n`` partitions."""
    return edges.repartition(n, edge_key), ranks.repartition(n, rank_key)


# -- the parts of one rank round, on plain (src, dst) edges ------------------
# The rank loop (linkrank.operators.rank) runs the same round on fixed-width
# keys over a cached link table; these are the readable single-round forms.

def damp(total: Column, damping: float = 0.85, reset: float = 0.15) -> Column:
    """``total * damping + reset`` as a column."""
    return total * F.lit(damping) + F.lit(reset)


def link_table(edges: DataFrame, distinct: bool = False) -> DataFrame:
    """``(src, dst, deg)``: the edges (or distinct links) with their source's out-degree."""
    e = distinct_edges(edges) if distinct else edges.select("src", "dst")
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    return e.join(deg, "src")


def attach_ranks(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, dst, deg, rank)``: each link with its source's current rank (inner join)."""
    return links.join(ranks.withColumnRenamed("id", "src"), "src")


def contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, dst, contrib)``: each link carries rank / deg of its source."""
    return attach_ranks(links, ranks).select("src", "dst",
                                             (F.col("rank") / F.col("deg")).alias("contrib"))


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """``(id, total)``: contributions summed per target (partial sums before the shuffle)."""
    return contribs.groupBy(F.col("dst").alias("id")).agg(F.sum("contrib").alias("total"))


def rank_step(links: DataFrame, ranks: DataFrame, damping: float = 0.85,
              reset: float = 0.15) -> DataFrame:
    """``(id, rank)``: one round of the rank rule; vertices that receive nothing drop out."""
    totals = sum_contributions(contributions(links, ranks))
    return totals.select("id", damp(F.col("total"), damping, reset).alias("rank"))

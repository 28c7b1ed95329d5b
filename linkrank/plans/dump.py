"""Jobs over the triple dump (``triple_lines``): edges, graph tables and ranks.

Every function takes ``(spark, base)``, where ``base`` is the folder holding
the tables, and returns a DataFrame. Malformed lines are dropped here; the
command-line jobs in :mod:`linkrank.plans.jobs` fail on them by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.operators import graph, rank
from linkrank.operators import redirects as redirected
from linkrank.sinks import files
from linkrank.sources import triples
from linkrank.sources.triples import DROP


def lines(spark: SparkSession, base: str) -> DataFrame:
    return triples.read_line_table(spark, base)


def edges(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(line_id, src, dst, *keep)`` of the dump, malformed lines dropped."""
    return triples.extract_edges(lines(spark, base), DROP, keep)


def raw_edges(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(line_id, src, dst, *keep)`` of every well-formed line, redelivered copies kept.

    The rank jobs take these and drop copies themselves on fixed-width keys
    (``dedupe_on="line_id"``), which is cheaper than shuffling the id strings.
    """
    return triples.extract_edges(lines(spark, base), DROP, keep, dedupe=False)


def ranked(spark: SparkSession, base: str, keep: tuple[str, ...] = (), **kwargs) -> DataFrame:
    """:func:`linkrank.operators.rank.pagerank` over the dump's edges."""
    return rank.pagerank(raw_edges(spark, base, keep), dedupe_on="line_id", **kwargs)


def extract_edges(spark: SparkSession, base: str) -> DataFrame:
    return edges(spark, base)


def malformed_lines(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The lines with fewer than three pieces, written to the quarantine table ``output``."""
    return files.write_table(triples.malformed_lines(lines(spark, base)), output, "malformed-lines")


def distinct_edges(spark: SparkSession, base: str) -> DataFrame:
    return graph.distinct_edges(edges(spark, base))


def edge_multiplicity(spark: SparkSession, base: str) -> DataFrame:
    return graph.edge_multiplicity(edges(spark, base))


def adjacency(spark: SparkSession, base: str) -> DataFrame:
    return graph.adjacency(edges(spark, base))


def adjacency_distinct(spark: SparkSession, base: str) -> DataFrame:
    return graph.adjacency(edges(spark, base), distinct=True)


def out_degrees(spark: SparkSession, base: str) -> DataFrame:
    return graph.out_degrees(edges(spark, base))


def in_degrees(spark: SparkSession, base: str) -> DataFrame:
    return graph.in_degrees(edges(spark, base))


def initial_ranks(spark: SparkSession, base: str) -> DataFrame:
    return graph.initial_ranks(edges(spark, base))


def edge_contributions(spark: SparkSession, base: str) -> DataFrame:
    return graph.edge_contributions(edges(spark, base))


def round_one_totals(spark: SparkSession, base: str) -> DataFrame:
    return graph.round_one_totals(edges(spark, base))


def self_loops(spark: SparkSession, base: str) -> DataFrame:
    return graph.self_loops(edges(spark, base))


def reciprocal_pairs(spark: SparkSession, base: str) -> DataFrame:
    return graph.reciprocal_pairs(edges(spark, base))


def unreached_sources(spark: SparkSession, base: str) -> DataFrame:
    return graph.unreached_sources(edges(spark, base))


def out_degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    return graph.out_degree_histogram(edges(spark, base))


def hub_share(spark: SparkSession, base: str) -> DataFrame:
    return graph.hub_share(edges(spark, base))


def bucket_sizes(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    return graph.bucket_sizes(edges(spark, base), n)


# -- ranking ---------------------------------------------------------------

def rank_bag(spark: SparkSession, base: str, rounds: int = rank.ROUNDS) -> DataFrame:
    """``(id, rank)`` after ten rounds over the bag of dump edges."""
    return ranked(spark, base, rounds=rounds)


def rank_set(spark: SparkSession, base: str, rounds: int = rank.ROUNDS) -> DataFrame:
    """``(id, rank)`` after ten rounds over the set of distinct dump links."""
    return ranked(spark, base, rounds=rounds, distinct=True)


def rank_bag_partitioned(spark: SparkSession, base: str, partitions: int = 8) -> DataFrame:
    """Bag ranks with the link table hash-partitioned by source into ``partitions``."""
    return ranked(spark, base, partitions=partitions)


def rank_set_partitioned(spark: SparkSession, base: str, partitions: int = 8) -> DataFrame:
    """Set ranks with links and ranks sharing one hash layout over ``partitions``."""
    return ranked(spark, base, distinct=True, partitions=partitions)


def rank_top3(spark: SparkSession, base: str) -> DataFrame:
    """``(position, id, rank)``: the three best vertices of the bag ranking."""
    ranks = rank_bag(spark, base)
    top = graph.top_k(ranks, 3, [F.desc("rank"), F.asc("id")], positive="rank")
    return top.select("position", "id", "rank")


def rank_pagelink_only(spark: SparkSession, base: str) -> DataFrame:
    """Bag ranks of the graph of page-link statements only."""
    st = triples.extract_statements(lines(spark, base), DROP, dedupe=False)
    links = st.where(F.col("predicate") == F.lit(text.PAGE_LINK_PREDICATE)).select("line_id", "src", "dst")
    return rank.pagerank(links, dedupe_on="line_id")


def rank_redirects(spark: SparkSession, base: str) -> DataFrame:
    """Bag ranks of pages: links from and to a name that redirects count for the page it ends at."""
    st = triples.extract_statements(lines(spark, base), DROP, dedupe=False)
    redirects = F.col("predicate") == F.lit(text.REDIRECT_PREDICATE)
    pages = redirected.final_pages(st.where(redirects).select("src", "dst"))
    links = st.where(~redirects).select("line_id", "src", "dst")
    names = links.select("src", "dst").unionByName(pages.select(F.col("name").alias("src"), F.col("page").alias("dst")))
    return rank.pagerank(redirected.with_pages(links, pages), dedupe_on="line_id", ids=names)


def rank_by_round(spark: SparkSession, base: str) -> DataFrame:
    """``(round, id, rank)`` for rounds 0 to 10 of the bag ranking."""
    return rank.pagerank_by_round(raw_edges(spark, base), dedupe_on="line_id")


BAG_AND_SET = (rank.Rule(), rank.Rule(distinct=True))


def vertex_survival_by_round(spark: SparkSession, base: str) -> DataFrame:
    """``(mode, round, vertices, total_rank, max_rank)`` for bag and set, rounds 0-10."""
    per_round = (rank.totals_by_round(raw_edges(spark, base), BAG_AND_SET, dedupe_on="line_id")
                 .withColumn("mode", F.when(F.col("rule") == 0, "bag").otherwise("set")))
    grid = (spark.range(0, rank.ROUNDS + 1)
            .select(F.col("id").cast("int").alias("round"),
                    F.explode(F.array(F.lit("bag"), F.lit("set"))).alias("mode")))
    return (grid.join(per_round, ["mode", "round"], "left")
            .select("mode", "round", F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
                    "total_rank", "max_rank"))


def rank_bag_vs_set(spark: SparkSession, base: str) -> DataFrame:
    """``(id, rank_bag, rank_set, diff)``; both modes rank the same vertices."""
    ranks = rank.pagerank_by_rules(raw_edges(spark, base), BAG_AND_SET, dedupe_on="line_id")
    return (ranks.select("id", F.col("rank.r0").alias("rank_bag"), F.col("rank.r1").alias("rank_set"))
            .withColumn("diff", F.col("rank_bag") - F.col("rank_set")))


def sink_vertices(spark: SparkSession, base: str) -> DataFrame:
    return graph.sink_vertices(ranked(spark, base), edges(spark, base))


def rank_damping_sweep(spark: SparkSession, base: str,
                       settings=((0.5, 0.5), (0.85, 0.15), (0.95, 0.05))) -> DataFrame:
    """``(damping, id, rank)``: the bag ranking at several (damping, reset) settings.

    The settings are ranked side by side over one link table: a link carries one
    message per round, with a share for each setting.
    """
    rules = [rank.Rule(damping, reset) for damping, reset in settings]
    ranks = rank.pagerank_by_rules(raw_edges(spark, base), rules, dedupe_on="line_id")
    each = F.array(*[F.struct(F.lit(rule.damping).alias("damping"), "id", F.col(f"rank.r{i}").alias("rank"))
                     for i, rule in enumerate(rules)])
    return ranks.select(F.inline(each))


def rank_until_converged(spark: SparkSession, base: str) -> DataFrame:
    """``(id, rank, rounds)``: the rule run until ranks stop moving (at most 300 rounds)."""
    return rank.pagerank_until_converged(raw_edges(spark, base), dedupe_on="line_id")


def rank_per_dump(spark: SparkSession, base: str) -> DataFrame:
    """``(dump_id, id, rank)``: each link dump's own graph ranked separately."""
    dumps = triples.read_table(spark, base, "dumps")
    link_dumps = dumps.where(F.col("source") == "links").select("dump_id")
    e = raw_edges(spark, base, keep=("dump_id",)).join(F.broadcast(link_dumps), "dump_id", "left_semi")
    return rank.pagerank(e, by=("dump_id",), dedupe_on="line_id")


def export_rank_lines(spark: SparkSession, base: str) -> DataFrame:
    """``(id, entity, value)``: bag ranks as rank-triple lines for ``<entity>`` ids."""
    return files.rank_triple_table(rank_bag(spark, base))


def rank_resume(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Bag ranks computed with every round recorded under ``state`` (resumable).

    Without ``state`` the records go below the folder in ``spark.checkpoint.dir``,
    to a folder named after the links, so that another application resumes there
    too. Changed links have records of their own, and resume like any others.
    """
    from linkrank.session import CHECKPOINT_CONF, checkpoint_dir

    shared = spark.sparkContext.getConf().get(CHECKPOINT_CONF) or checkpoint_dir(spark)
    return rank.pagerank_resumable(raw_edges(spark, base), state or f"{shared.rstrip('/')}/rank-resume",
                                   dedupe_on="line_id", state_per_input=state is None)


# -- validation and load reports ---------------------------------------------

def triple_line_classes(spark: SparkSession, base: str) -> DataFrame:
    """``(dump_id, class, lines)``: how many distinct lines fall in each shape class."""
    return (triples.classify_lines(lines(spark, base))
            .groupBy("dump_id", "class").agg(F.count(F.lit(1)).alias("lines")))


def redelivered_lines(spark: SparkSession, base: str) -> DataFrame:
    """``(line_id, copies)`` for lines delivered more than once."""
    return (lines(spark, base).groupBy("line_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def predicate_profile(spark: SparkSession, base: str) -> DataFrame:
    """``(predicate, lines, subjects, objects)`` per predicate piece."""
    st = triples.extract_statements(lines(spark, base), DROP)
    return st.groupBy("predicate").agg(F.count(F.lit(1)).alias("lines"),
                                       F.count_distinct("src").alias("subjects"),
                                       F.count_distinct("dst").alias("objects"))


def dump_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per dump: catalog facts, line and malformed counts, load time range."""
    tl = lines(spark, base)
    per_line = triples.dedupe_lines(
        triples.with_pieces(tl).select("line_id", "dump_id", "loaded_at",
                                       (F.col("pieces") < 3).alias("bad")))
    stats = per_line.groupBy("dump_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("malformed"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    dumps = triples.read_table(spark, base, "dumps").select("dump_id", "source", "lang")
    return (dumps.join(stats, "dump_id", "full_outer")
            .select("dump_id", "source", "lang",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed"),
                    "first_loaded", "last_loaded"))


LATE_AFTER_SECONDS = 30 * 24 * 3600


def late_statements(spark: SparkSession, base: str) -> DataFrame:
    """``(dump_id, timed_lines, late_lines, max_lag_days)`` over lines with a revision time."""
    timed = triples.dedupe_lines(
        lines(spark, base).where(F.col("revised_at").isNotNull())
        .select("line_id", "dump_id",
                (F.unix_micros("loaded_at") - F.unix_micros("revised_at")).alias("lag")))
    return timed.groupBy("dump_id").agg(
        F.count(F.lit(1)).alias("timed_lines"),
        F.count_if(F.col("lag") > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("late_lines"),
        (F.max("lag") / F.lit(86_400_000_000.0)).alias("max_lag_days"))

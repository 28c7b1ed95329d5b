"""Related pages: those that many of the same pages link to.

The relation of two pages is the cosine of their sets of linking pages. Counting
it for every two pages that share a link would take work with the square of a
hub's links. Here each page meets only the likeliest partners: of every page
that links to it, the ``partners`` targets with the fewest links, because among
targets with one link in common those score highest; and the same among pages
that share two linking pages, picked by hash, for relations that rest on several
links. The scores of these pairs are then counted over all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import top_k_per_group
from linkrank.operators.rank import materialize
from linkrank.operators.spread import join_spread


def likely_pairs(links: DataFrame, sizes: DataFrame, partners: int, pickings: int) -> DataFrame:
    """``(few, many, few_n, many_n)``: each pair of pages worth comparing once, the one with fewer links first."""
    picked = lambda seed: F.min(F.struct(F.xxhash64(F.lit(seed), "src"), "src"))["src"]
    both = links.groupBy("dst").agg(*[picked(i).alias(f"p{i}") for i in range(2 * pickings)])
    pairs = F.array(*[F.when(F.col(f"p{2 * i}") != F.col(f"p{2 * i + 1}"),
                             F.array(F.least(f"p{2 * i}", f"p{2 * i + 1}"), F.greatest(f"p{2 * i}", f"p{2 * i + 1}")))
                      for i in range(pickings)])
    shared = both.select("dst", F.explode(F.array_distinct(F.array_compact(pairs))).alias("key"))
    groups = links.select("dst", F.array("src").alias("key")).unionByName(shared)
    members = materialize(join_spread(groups, sizes, "dst", sizes).select(
        "key", F.struct("n", F.col("dst").alias("id")).alias("page")))
    few = top_k_per_group(members, partners, ["key"], [F.col("page.n"), F.xxhash64("page.id", "key"), F.col("page.id")])
    lists = few.groupBy("key").agg(F.collect_list("page").alias("others"))  # at most ``partners`` each
    uses = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    met = join_spread(members, lists, "key", uses).select("page", F.explode("others").alias("other"))
    low, high = F.least("page", "other"), F.greatest("page", "other")
    return (met.where("page.id != other.id").select(low.alias("low"), high.alias("high")).distinct()
            .select(F.col("low.id").alias("few"), F.col("high.id").alias("many"),
                    F.col("low.n").alias("few_n"), F.col("high.n").alias("many_n")))


def related_pages(links: DataFrame, k: int = 10, partners: int = 16, pickings: int = 8) -> DataFrame:
    """``(id, related_id, score)``: up to ``k`` related pages of every linked page, the closest ones found.

    ``links`` holds integer ``(src, dst)``; repeats and self-loops change nothing. Every score is exact.
    """
    links = materialize(links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    sizes = materialize(links.groupBy("dst").agg(F.count(F.lit(1)).alias("n")))
    pairs = materialize(likely_pairs(links, sizes, partners, pickings))
    # Each pair goes through the links of the page that has fewer.
    uses = pairs.groupBy("few").agg(F.count(F.lit(1)).alias("n"))
    through = join_spread(pairs, links.select(F.col("dst").alias("few"), "src"), "few", uses)
    common = (through.join(links.withColumnRenamed("dst", "many"), ["src", "many"])
              .groupBy("few", "many", "few_n", "many_n").agg(F.count(F.lit(1)).alias("common")))
    score = F.col("common") / F.sqrt(F.col("few_n").cast("double") * F.col("many_n"))
    ways = F.array(F.struct(F.col("few").alias("id"), F.col("many").alias("related_id")),
                   F.struct(F.col("many").alias("id"), F.col("few").alias("related_id")))
    scored = common.select(F.explode(ways).alias("way"), score.alias("score")).select("way.*", "score")
    return top_k_per_group(scored, k, ["id"], [F.desc("score"), F.asc("related_id")]).drop("position")

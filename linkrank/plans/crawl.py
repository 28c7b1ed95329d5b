"""Jobs over the crawl link table (``link_edges``) with integer resource ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph, rank, related, search, suggest
from linkrank.operators.spread import join_spread
from linkrank.plans.resources import resources
from linkrank.session import scratch_path
from linkrank.sinks import files
from linkrank.sources import triples
from linkrank.sources.triples import DROP, read_table

# Stand-in IRIs for crawl ids when the crawl is rendered as triple lines.
CRAWL_ID_PREFIX = "http://kb.example.net/id/"
CRAWL_LINK_PREDICATE = "http://kb.example.net/ontology/pageLink"


def link_edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "link_edges")


def crawl_edges(spark: SparkSession, base: str) -> DataFrame:
    """``(src, dst)``: one edge per crawl row with a resolved target."""
    return (link_edges(spark, base).where(F.col("dst_id").isNotNull())
            .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))


def crawl_rank_bag(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Bag ranks of the crawl, written to the table ``output``."""
    return files.write_table(rank.pagerank(crawl_edges(spark, base)), output, "crawl-ranks")


def crawl_rank_set(spark: SparkSession, base: str) -> DataFrame:
    return rank.pagerank(crawl_edges(spark, base), distinct=True)


def portal_rank(spark: SparkSession, base: str) -> DataFrame:
    """Bag ranks of the portal's links, most of which may leave one start page.

    Any source with more than half a task's share of the links is split, so no
    task carries the start page alone, however small the portal.
    """
    links = read_table(spark, base, "portal_links").where(F.col("dst_id").isNotNull())
    return rank.pagerank(links, src="src_id", dst="dst_id", hub_min_edges=0)


def crawl_text_rank_bag(spark: SparkSession, base: str) -> DataFrame:
    """The crawl rendered as triple lines and ranked by the text path."""
    rendered = triples.render_triple_lines(crawl_edges(spark, base), "src", "dst",
                                           CRAWL_ID_PREFIX, CRAWL_LINK_PREDICATE)
    e = triples.extract_edges(rendered, DROP)
    return rank.pagerank(e)


def crawl_rank_top10_labeled(spark: SparkSession, base: str) -> DataFrame:
    """The ten best crawl resources with their IRI, label and category."""
    top = graph.top_k(rank.pagerank(crawl_edges(spark, base)), 10, [F.desc("rank"), F.asc("id")])
    entries = (resources(spark, base)
               .select(F.col("resource_id").alias("id"), "iri", "label", "category")
               .join(F.broadcast(top.select("id")), "id", "left_semi"))
    return (top.join(entries, "id", "left")
            .select("position", "id", "rank", "iri", "label", "category"))


def crawl_top5_by_category(spark: SparkSession, base: str) -> DataFrame:
    """The five best crawl resources of each category ('unknown' when none)."""
    ranks = rank.pagerank(crawl_edges(spark, base))
    cats = resources(spark, base).select(F.col("resource_id").alias("id"), "category")
    labeled = (ranks.join(cats, "id", "left")
               .withColumn("category", F.coalesce("category", F.lit("unknown"))))
    top = graph.top_k_per_group(labeled, 5, ["category"], [F.desc("rank"), F.asc("id")])
    return top.select("category", "position", "id", "rank")


def crawl_degrees(spark: SparkSession, base: str) -> DataFrame:
    """``(id, out_deg, in_deg, unresolved)`` of every crawl vertex, in one aggregation."""
    le = link_edges(spark, base)
    resolved = F.col("dst_id").isNotNull()
    as_src = F.struct(F.col("src_id").alias("id"),
                      F.when(resolved, 1).otherwise(0).alias("o"),
                      F.lit(0).alias("i"),
                      F.when(resolved, 0).otherwise(1).alias("u"))
    as_dst = F.struct(F.col("dst_id").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                      F.lit(0).alias("u"))
    ends = F.when(resolved, F.array(as_src, as_dst)).otherwise(F.array(as_src))
    return (le.select(F.explode(ends).alias("e")).select("e.*")
            .groupBy("id")
            .agg(F.sum("o").cast("bigint").alias("out_deg"),
                 F.sum("i").cast("bigint").alias("in_deg"),
                 F.sum("u").cast("bigint").alias("unresolved")))


def crawl_related_pages(spark: SparkSession, base: str) -> DataFrame:
    """``(id, related_id, score)``: up to ten pages for each resource that mostly the same pages link to."""
    return related.related_pages(crawl_edges(spark, base))


def crawl_search_index(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """``(word, id, links, rank)``: resources by the words of the anchors that lead to them, with their rank.

    Writes the index to the new folder ``path``, by default below the session's
    checkpoint folder; :func:`linkrank.operators.search.look_up` finds one word there.
    """
    path = path or scratch_path(spark, "search-index")
    links = link_edges(spark, base).select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "anchor")
    found = search.anchor_words(links)
    uses = found.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    ranked = join_spread(found, rank.pagerank(crawl_edges(spark, base)), "id", uses, "left")
    search.write_index(ranked.select("word", "id", "links", "rank"), path)
    return search.read_index(spark, path)


def _classified(spark: SparkSession, base: str):
    from linkrank.operators import classify

    le = link_edges(spark, base)
    # A self-loop would show a vertex its own label.
    links = (le.where(F.col("dst_id") != F.col("src_id"))
             .groupBy(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("n")))
    ids = (le.select(F.col("src_id").alias("id"))
           .unionByName(le.where(F.col("dst_id").isNotNull()).select(F.col("dst_id").alias("id")))
           .distinct())
    res = resources(spark, base).select(F.col("resource_id").alias("id"), "category")
    labels = res.where(F.col("category").isNotNull()).join(ids, "id", "left_semi")
    targets = ids.join(res.where(F.col("category").isNotNull()), "id", "left_anti")
    return classify.classify(links, labels, targets)


def category_classifier(spark: SparkSession, base: str) -> DataFrame:
    """``(id, category, score)``: predicted categories of crawl resources without one."""
    return _classified(spark, base).predictions


def category_classifier_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """One row: held-out accuracy of the category classifier, the held-out
    majority share it must beat, and the held-out and training counts."""
    return _classified(spark, base).report


def _predicted(spark: SparkSession, base: str):
    from linkrank.operators import predict

    le = link_edges(spark, base)
    links = (le.where(F.col("dst_id").isNotNull() & (F.col("src_id") != F.col("dst_id")))
             .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "found_at"))
    cats = (resources(spark, base).where(F.col("category").isNotNull())
            .select(F.col("resource_id").alias("id"), "category"))
    return predict.reverse_links(links, cats)


def link_prediction(spark: SparkSession, base: str) -> DataFrame:
    """``(src, dst, score)``: every absent reverse of a crawl link, scored by how
    likely it is to appear (a model learned from when reverse links appeared)."""
    return _predicted(spark, base).scores


def link_prediction_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """One row: held-out area under the ROC curve of the link scores, with counts."""
    return _predicted(spark, base).report


def link_suggestions(spark: SparkSession, base: str, as_of: str = "2026-10-01 00:00:00+00:00",
                     report: str | None = None) -> DataFrame:
    """``(src_id, position, dst_id, score)``: ten pages for each resource that it will probably link to.

    Suggestions rest on links found before ``as_of``. How many of the later
    links they foresee is written to the table ``report``, next to the number
    that the most linked pages alone would foresee.
    """
    found = (link_edges(spark, base).where("dst_id is not null and src_id != dst_id")
             .groupBy(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).agg(F.min("found_at").alias("first")))
    found = rank.materialize(found.select("src", "dst", (F.col("first") < F.lit(as_of).cast("timestamp")).alias("known")))
    links, later = found.where("known").select("src", "dst"), found.where("not known").select("src", "dst")
    groups = suggest.groups_by_links(links, resources(spark, base).select(F.col("resource_id").alias("id"), "category"))
    suggested = rank.materialize(suggest.suggest_links(links, groups))
    popular = suggest.suggest_links(links, groups.withColumn("group", F.lit("all")))
    foreseen = lambda some: later.join(some, ["src", "dst"], "left_semi").select(F.count(F.lit(1)).alias("n"))
    counts = [later.select(F.count(F.lit(1)).alias("n")), foreseen(suggested), foreseen(popular)]
    names = ("later_links", "suggested", "suggested_by_popularity")
    rows = [c.select(F.lit(name).alias("measure"), "n") for name, c in zip(names, counts)]
    files.write_table(rows[0].unionByName(rows[1]).unionByName(rows[2]), report, "suggestion-report")
    return suggested.select(F.col("src").alias("src_id"), "position", F.col("dst").alias("dst_id"), "score")

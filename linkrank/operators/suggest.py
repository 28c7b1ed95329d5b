"""Link suggestions: the pages that resources of the same kind link to most.

Resources fall into groups: their category or, where it is unknown, the
commonest category among the resources they share links with. Each group has
one list of all pages, likeliest first. A resource with m links finds ten pages
that it does not link to within the first m + 11 places of its group's list, so
the work grows with the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import top_k_per_group
from linkrank.operators.rank import materialize
from linkrank.operators.spread import join_spread

#: Groups beyond the largest ones are treated like resources without a group.
MOST_GROUPS = 64
#: Places of each group's list that are broadcast; only resources with about as many links look further.
SHORT_LIST = 1_000
#: What a link from any group counts, next to one from the resource's own group.
FROM_ANYWHERE = 0.1


def groups_by_links(links: DataFrame, categories: DataFrame) -> DataFrame:
    """``(id, group)`` for every end of ``links`` (``src``, ``dst``), from ``categories`` (``id``, ``category``)."""
    largest = [r[0] for r in categories.where("category is not null").groupBy("category").count()
               .orderBy(F.desc("count"), "category").limit(MOST_GROUPS).collect()]
    own = categories.where(F.col("category").isin(largest)).groupBy("id").agg(F.min("category").alias("own"))
    ends = links.select(F.col("src").alias("id"), F.col("dst").alias("near")).unionAll(links.select("dst", "src"))
    uses = ends.groupBy("near").agg(F.count(F.lit(1)).alias("n"))
    votes = (join_spread(ends, own.withColumnRenamed("id", "near"), "near", uses)
             .groupBy("id", "own").agg(F.count(F.lit(1)).alias("n")))
    likely = votes.groupBy("id").agg(F.max(F.struct("n", "own"))["own"].alias("likely"))
    return (ends.select("id").distinct().join(own, "id", "left").join(likely, "id", "left")
            .select("id", F.coalesce("own", "likely", F.lit("")).alias("group")))


def placed(rows: DataFrame) -> DataFrame:
    """Add ``place``: a row's number in its ``group`` by falling ``score``, then by ``id``.

    A group may be larger than a task: rows are sorted over all tasks, and each
    task's part of a group starts where the part before it ends.
    """
    order = [F.desc("score"), F.asc("id")]
    parts = materialize(rows.repartitionByRange("group", *order).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("group", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    number = F.row_number().over(Window.partitionBy("group", "part").orderBy(*order))
    return (parts.withColumn("number", number).join(starts, ["group", "part"])
            .select("group", "id", "score", (F.col("start") + F.col("number")).alias("place")))


def suggest_links(links: DataFrame, groups: DataFrame, k: int = 10) -> DataFrame:
    """``(src, position, dst, score)``: ``k`` pages for each source of ``links`` that it does not link to yet.

    ``links`` holds distinct ``(src, dst)`` without self-links, ``groups`` one
    ``(id, group)`` for every end. Pages come from the same links; a source gets
    fewer than ``k`` only if it links to nearly all of them.
    """
    groups = materialize(groups)
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(join_spread(links, groups.select(F.col("id").alias("src"), "group"), "src", degrees)
                         .groupBy("group", F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    names = [r[0] for r in groups.select("group").distinct().collect()]  # at most MOST_GROUPS + 1
    everywhere = (groups.select("id").join(counts.groupBy("id").agg(F.sum("n").alias("all")), "id", "left")
                  .withColumn("group", F.explode(F.array(*map(F.lit, names)))))
    score = F.coalesce("n", F.lit(0)) + FROM_ANYWHERE * F.coalesce("all", F.lit(0))
    lists = materialize(placed(everywhere.join(counts, ["group", "id"], "left").select("group", "id", score.alias("score"))))

    wanted = (degrees.join(groups.withColumnRenamed("id", "src"), "src")
              .select("src", "group", F.explode(F.sequence(F.lit(1), F.col("n") + k + 1)).alias("place")))
    short = lists.where(F.col("place") <= SHORT_LIST)
    found = (wanted.where(F.col("place") <= SHORT_LIST).join(F.broadcast(short), ["group", "place"])
             .unionByName(wanted.where(F.col("place") > SHORT_LIST).join(lists, ["group", "place"]))
             .select("src", F.col("id").alias("dst"), "score", "place").where("src != dst"))
    new = found.join(links.select("src", "dst"), ["src", "dst"], "left_anti")
    return top_k_per_group(new, k, ["src"], [F.asc("place")]).select("src", "position", "dst", "score")

"""Following redirects to the pages they end at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import materialize
from linkrank.operators.spread import join_spread

#: Names and pages that are sent to every task at once; longer tables are joined by shuffling.
MOST_CHARS = 32_000_000


def final_pages(redirects: DataFrame) -> DataFrame:
    """``(name, page)`` of every name that redirects.

    ``redirects`` holds ``(src, dst)``; of several targets the least counts. The
    page is the first name on the way that does not redirect. Redirects that run
    into a cycle end at its least name.

    Each round doubles the way known of every name, by looking up what is known
    of the name it has led to. So a chain takes as many rounds as its length has
    binary digits, and names still on their way when the known part is as long
    as there are such names can only be running in circles.
    """
    state = materialize(redirects.groupBy(F.col("src").alias("name")).agg(F.min("dst").alias("at"))
                        .select("name", "at", F.col("name").alias("least"), F.lit(False).alias("done")))
    length = 1
    while (moving := state.where("not done").count()) > length:
        state = materialize(_look_up(state.where("not done"), state).select(
            "name", F.coalesce("next_at", "at").alias("at"), F.least("least", "next_least").alias("least"),
            F.coalesce("next_done", F.lit(True)).alias("done")).unionByName(state.where("done")))
        length *= 2
    # Names that are not done and lead to one that redirects are all in circles, each known whole.
    page = (F.when(F.col("next_done").isNull(), F.col("at")).when(F.col("next_done"), F.col("next_at"))
            .otherwise(F.col("next_least")))
    return materialize(_look_up(state.where("not done"), state).select("name", page.alias("page"))
                       .unionByName(state.where("done").select("name", F.col("at").alias("page"))))


def _look_up(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``rows`` with what ``state`` knows of the names they have led to."""
    uses = rows.groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    known = state.select(F.col("name").alias("at"), F.col("at").alias("next_at"), F.col("least").alias("next_least"),
                         F.col("done").alias("next_done"))
    return join_spread(rows, known, "at", uses, "left")


def with_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """``links`` with both ends, ``src`` and ``dst``, replaced by their pages."""
    chars = pages.agg(F.sum(F.length("name") + F.length("page"))).first()[0] or 0
    for end in ("src", "dst"):
        table = pages.select(F.col("name").alias(end), F.col("page").alias("_page"))
        if chars <= MOST_CHARS:
            links = links.join(F.broadcast(table), end, "left")
        else:
            links = join_spread(links, table, end, links.groupBy(end).agg(F.count(F.lit(1)).alias("n")), "left")
        links = links.withColumn(end, F.coalesce("_page", end)).drop("_page")
    return links

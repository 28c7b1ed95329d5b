"""The monthly release: current English links, their ranks, and what changed since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import rank
from linkrank.plans import dump, snapshots
from linkrank.plans.resources import resolve_iris, resources
from linkrank.session import scratch_path
from linkrank.sinks import files, releases
from linkrank.sources import rank_lines, triples
from linkrank.sources.triples import DROP

PREVIOUS_RUN = "ranks_bag_2026-10"


def compared(ranks: DataFrame, earlier: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, rank, previous_rank, status, label)`` for every id ranked now or earlier.

    ``earlier`` holds ``(entity, rank)``, where an entity may have several ranks
    and counts with its highest; ``labels`` holds one ``(iri, label)`` per IRI.
    """
    before = (earlier.groupBy(F.concat(F.lit("<"), "entity", F.lit(">")).alias("id"))
              .agg(F.max("rank").alias("previous_rank")))
    status = F.when(F.col("previous_rank").isNull(), "new").when(F.col("rank").isNull(), "lost").otherwise("kept")
    named = labels.select(F.concat(F.lit("<"), "iri", F.lit(">")).alias("id"), "label")
    return (ranks.join(before, "id", "full_outer").join(named, "id", "left")
            .select("id", "rank", "previous_rank", status.alias("status"), "label"))


def rank_release(spark: SparkSession, base: str, previous_run: str | None = PREVIOUS_RUN,
                 output: str | None = None) -> DataFrame:
    """Publish this month's ranks at ``output``, next to those of the last published run.

    The last run is ``previous_run`` of the ``rank_lines`` table or, if that is
    None, the release that ``output`` holds so far. A release consists of the
    tables ``links``, ``ranks``, ``rank_lines`` (for the next release to compare
    with), ``malformed_lines`` and ``rejected_rank_lines``, which
    :func:`linkrank.sinks.releases.read` returns. Returns ``ranks``.
    """
    output = output or scratch_path(spark, "release")
    lines = (rank_lines.read_rank_table(spark, base).where(F.col("run") == previous_run) if previous_run
             else releases.read(spark, output, "rank_lines"))

    def build(write) -> None:
        write(triples.malformed_lines(dump.lines(spark, base)), "malformed_lines")
        write(rank_lines.reject_rank_lines(lines), "rejected_rank_lines")
        links = write(snapshots.current_links(spark, base), "links")
        ranks = rank.pagerank(links, times="n")
        release = write(compared(ranks, rank_lines.parse_rank_lines(lines, DROP), resolve_iris(resources(spark, base))),
                        "ranks")
        write(files.rank_triple_table(release.where("rank is not null")).select("value"), "rank_lines")

    releases.publish(spark, output, build)
    return releases.read(spark, output, "ranks")

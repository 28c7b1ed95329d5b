"""Joins to per-key tables when one key holds a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph
from linkrank.operators.spread import join_spread

HUB, ROWS = 7, 3_000


@pytest.fixture(scope="module")
def rows(spark):
    """``(line_id, src, dst)``: a third of the rows leave one source, a tenth have none."""
    src = F.when(F.col("id") % 3 == 0, HUB).when(F.col("id") % 10 != 1, 100 + F.col("id") % 400)
    return spark.range(ROWS).select(F.col("id").alias("line_id"), src.cast("long").alias("src"),
                                    (F.col("id") % 50).alias("dst"))


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_equal_those_of_a_plain_join(rows, how):
    counts = rows.groupBy("src").agg(F.count("*").alias("n"))
    table = counts.where("src % 2 = 1").select("src", (F.col("src") * 2).alias("twice"))
    got = join_spread(rows, table, "src", counts, how, piece_rows=50)
    want = rows.join(table, "src", how)
    assert sorted_rows(got.select("line_id", "src", "dst", "twice")) == sorted_rows(
        want.select("line_id", "src", "dst", "twice"))


def test_no_task_holds_the_whole_hub(spark, rows):
    counts = rows.groupBy("src").agg(F.count("*").alias("n"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled",
                                             "spark.sql.shuffle.partitions")}
    for k, v in zip(before, ("-1", "false", "40")):
        spark.conf.set(k, v)
    try:
        # Reading n keeps the optimizer from dropping the join.
        largest = lambda df: max(r["rows"] for r in df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("n")).collect())
        assert largest(rows.join(counts, "src", "left")) >= ROWS / 3
        assert largest(join_spread(rows, counts, "src", counts, "left", piece_rows=20)) <= ROWS / 10
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_first_round_shares_do_not_depend_on_the_split(rows):
    edges = rows.where("src is not null")
    for table in (graph.edge_contributions, graph.round_one_totals):
        split, whole = (sorted_rows(table(edges, piece_rows=n).select(
            *[F.round(c, 9).alias(c) if t == "double" else c for c, t in table(edges).dtypes])) for n in (20, 10**9))
        assert split == whole

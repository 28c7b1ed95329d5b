"""Random walkers are counted per vertex."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank, walks


def test_each_walker_draws_once(spark):
    at = spark.createDataFrame([(0, 0, 3, 25), (1, 3, 0, 1), (2, 3, 1, 10)], "vid long, first long, deg long, n long")
    got = walks._walkers(at, 25, partitions=4, piece_walkers=10).groupBy("vid").agg(F.sort_array(F.collect_list("walker")))
    assert {r[0]: r[1] for r in got.collect()} == {0: list(range(25)), 1: [0], 2: list(range(10))}


def test_walks_keep_one_row_per_vertex(spark, monkeypatch):
    edges = spark.range(60).select((F.col("id") % 10).alias("src"), (F.col("id") * 7 % 12).alias("dst"))
    sizes = []
    keep = walks.materialize
    monkeypatch.setattr(walks, "materialize", lambda df, *n: sizes.append((kept := keep(df, *n)).count()) or kept)
    found = walks.random_walk_rank(rank.prepare(edges), walks_per_vertex=200, damping=0.4)
    assert found.agg(F.sum("rank")).first()[0] == pytest.approx(1, abs=0.05)
    assert max(sizes) <= 60

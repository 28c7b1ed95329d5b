"""Several rank rules over one link table give what each gives alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank
from linkrank.plans import dump

RULES = (rank.Rule(), rank.Rule(0.5, 0.5), rank.Rule(distinct=True))


@pytest.fixture()
def links(spark):
    """A made-up graph with repeated links, a hub and copies of some lines."""
    e = spark.range(600).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 3 == 0, "hub").otherwise(F.concat(F.lit("v"), F.col("id") % 23)).alias("src"),
        F.concat(F.lit("v"), F.col("id") * 7 % 41).alias("dst"))
    return e.unionByName(e.where("line_id % 5 = 0"))


@pytest.mark.parametrize("hub_min_edges", [0, rank.HUB_MIN_EDGES])
def test_rules_side_by_side(spark, links, hub_min_edges):
    got = {r.id: r["rank"] for r in rank.pagerank_by_rules(links, RULES, hub_min_edges=hub_min_edges,
                                                           dedupe_on="line_id").collect()}
    for i, rule in enumerate(RULES):
        alone = rank.pagerank(links, damping=rule.damping, reset=rule.reset, distinct=rule.distinct, dedupe_on="line_id")
        assert {k: r[i] for k, r in got.items()} == pytest.approx({r.id: r["rank"] for r in alone.collect()})


def test_totals_of_every_round(spark, links):
    got = {(r["round"], r.rule): r for r in rank.totals_by_round(links, RULES, dedupe_on="line_id").collect()}
    assert len(got) == 11 * len(RULES)
    for r in (rank.pagerank_by_round(links, distinct=True, dedupe_on="line_id").groupBy("round")
              .agg(F.count("id").alias("n"), F.sum("rank").alias("total"), F.max("rank").alias("top")).collect()):
        found = got[r["round"], 2]
        assert (found.vertices, found.total_rank, found.max_rank) == (r.n, pytest.approx(r.total), pytest.approx(r.top))


@pytest.mark.parametrize("job", [dump.rank_damping_sweep, dump.rank_bag_vs_set, dump.vertex_survival_by_round,
                                 dump.rank_pagelink_only])
def test_one_link_table_of_single_lines(spark, tables, monkeypatch, job):
    prepared = []
    prepare = rank.prepare
    monkeypatch.setattr(rank, "prepare", lambda edges, *args, **kwargs: prepared.append(edges) or prepare(edges, *args, **kwargs))
    base = str(tables / "sf0.001")
    job(spark, base).count()
    (edges,) = prepared
    assert edges.count() <= dump.raw_edges(spark, base).count()
    plan = edges._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan  # copies of lines are removed on keys, not on whole ids

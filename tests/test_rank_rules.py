"""The rank rule on small graphs with exact answers, and its invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank


def edges_of(spark, spec: str, ids: str = "string"):
    """'ab bc' -> edges a->b, b->c; integer ids map letters to their code points."""
    pairs = [(e[0], e[1]) for e in spec.split()]
    if ids == "int":
        pairs = [(ord(a), ord(b)) for a, b in pairs]
        return spark.createDataFrame(pairs, "src bigint, dst bigint")
    return spark.createDataFrame(pairs, "src string, dst string")


def as_dict(df, ids: str = "string"):
    rows = df.collect()
    if ids == "int":
        return {chr(r.id): r.rank for r in rows}
    return {r.id: r.rank for r in rows}


CASES = [
    # spec, distinct, rounds, expected
    ("ab bc ca", False, 10, {"a": 1.0, "b": 1.0, "c": 1.0}),
    ("ab bc cd", False, 0, {"a": 1.0, "b": 1.0, "c": 1.0}),
    ("ab bc cd", False, 2, {"c": 1.0, "d": 1.0}),
    ("ab bc cd", False, 10, {}),
    ("ra ab ba", False, 10, {"a": 1.0, "b": 1.196874404}),
    ("ab ba bc", False, 1, {"a": 0.575, "b": 1.0, "c": 0.575}),
    ("ab ba bc", False, 10, {"a": 0.338731488, "b": 0.437921765, "c": 0.338731488}),
    ("ab ab ac ba ca", False, 10, {"a": 1.369003652, "b": 1.037330899, "c": 0.593665449}),
    ("ab ab ac ba ca", True, 10, {"a": 1.369003652, "b": 0.815498174, "c": 0.815498174}),
    ("aa ab", False, 10, {"a": 0.261011671, "b": 0.261011671}),
    ("ab ab ac bc ca cc cd rs sa", False, 10,
     {"a": 0.402408553, "b": 0.385407085, "c": 0.859867488, "d": 0.402408553}),
    ("ab ab ac bc ca cc cd rs sa", True, 10,
     {"a": 0.406132875, "b": 0.328138219, "c": 0.871247447, "d": 0.406132875}),
]


@pytest.mark.parametrize("ids", ["string", "int"])
@pytest.mark.parametrize("hub_min_edges", [rank.HUB_MIN_EDGES, 0])
@pytest.mark.parametrize("spec,distinct,rounds,expected", CASES)
def test_small_graphs(spark, spec, distinct, rounds, expected, ids, hub_min_edges):
    # hub_min_edges=0 sends every source above the share threshold through the
    # hub path, which must give the same ranks.
    got = as_dict(rank.pagerank(edges_of(spark, spec, ids), rounds=rounds, distinct=distinct,
                                hub_min_edges=hub_min_edges), ids)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-8)


def test_partition_count_and_row_order_do_not_matter(spark):
    e = edges_of(spark, "ab ab ac bc ca cc cd rs sa ba")
    base = as_dict(rank.pagerank(e))
    for n in (1, 3, 8, 13):
        shuffled = e.orderBy(F.rand(n))
        got = as_dict(rank.pagerank(shuffled, partitions=n))
        assert got.keys() == base.keys()
        for k in base:
            assert got[k] == pytest.approx(base[k], rel=1e-12)


def test_set_mode_equals_bag_mode_on_distinct_links(spark):
    e = edges_of(spark, "ab ac bc ca cc cd rs sa ba")
    bag = as_dict(rank.pagerank(e))
    st = as_dict(rank.pagerank(e, distinct=True))
    assert bag == pytest.approx(st, rel=1e-12)


def test_by_round_law_and_final_round(spark):
    e = edges_of(spark, "ab ab ac bc ca cc cd rs sa")
    rounds = rank.pagerank_by_round(e).collect()
    by_t = {}
    for r in rounds:
        by_t.setdefault(r.round, {})[r.id] = r.rank
    assert by_t[0] == {"a": 1.0, "b": 1.0, "c": 1.0, "r": 1.0, "s": 1.0}
    pairs = [tuple(p) for p in "ab ab ac bc ca cc cd rs sa".split()]
    for t in range(10):
        targets = {d for s, d in pairs if s in by_t.get(t, {})}
        assert set(by_t.get(t + 1, {})) == targets
    final = as_dict(rank.pagerank(e))
    assert by_t[10] == pytest.approx(final, rel=1e-12)


def test_groups_rank_independently(spark):
    rows = [("g1", "a", "b"), ("g1", "b", "a"), ("g2", "a", "b"), ("g2", "b", "c"), ("g2", "c", "a"),
            ("g2", "a", "c")]
    e = spark.createDataFrame(rows, "g string, src string, dst string")
    got = {(r.g, r.id): r.rank for r in rank.pagerank(e, by=("g",)).collect()}
    for g in ("g1", "g2"):
        alone = as_dict(rank.pagerank(e.where(F.col("g") == g).select("src", "dst")))
        for k, v in alone.items():
            assert got[(g, k)] == pytest.approx(v, rel=1e-12)
    assert len(got) == 2 + 3


def test_until_converged_reaches_the_limit(spark):
    e = edges_of(spark, "ab ba bc cb ca")
    got = rank.pagerank_until_converged(e).collect()
    assert {r.rounds for r in got} == {got[0].rounds}
    again = {r.id: r.rank for r in rank.pagerank(e, rounds=got[0].rounds + 40).collect()}
    for r in got:
        assert r.rank == pytest.approx(again[r.id], rel=1e-8)


def test_null_ids_are_dropped_before_degrees(spark):
    e = spark.createDataFrame([("a", "b"), ("a", None), ("b", "a")], "src string, dst string")
    assert as_dict(rank.pagerank(e)) == pytest.approx({"a": 1.0, "b": 1.0})


def test_link_table_is_not_shuffled_in_the_loop(spark):
    e = edges_of(spark, "ab ab ac bc ca cc cd rs sa")
    g = rank.prepare(e)
    nxt = rank.step(g, rank.step(g, rank.initial(g)))
    plan = nxt._jdf.queryExecution().executedPlan().toString()
    # The only exchanges are the two rounds' aggregations and the first join's
    # rank side: never one above the cached link table.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "InMemoryTableScan" in line and "_d0" in line and "w#" in line:
            assert "Exchange" not in lines[i - 1]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    g.release()


def test_single_round_parts_match_the_loop(spark):
    from linkrank.operators import graph

    e = edges_of(spark, "ab ab ac bc ca cc cd rs sa")
    links = graph.link_table(e)
    ranks = graph.initial_ranks(e)
    contribs = graph.contributions(links, ranks).collect()
    per_src = {}
    for r in contribs:
        per_src[r.src] = per_src.get(r.src, 0.0) + r.contrib
    assert per_src == pytest.approx({k: 1.0 for k in "abcrs"})
    for _ in range(10):
        ranks = graph.rank_step(links, ranks)
    loop = as_dict(rank.pagerank(e))
    assert as_dict(ranks) == pytest.approx(loop, rel=1e-12)


def test_hub_with_a_third_of_the_edges_is_split(spark):
    # A generated graph: one source starts a third of all edges.
    n = 30_000
    e = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hub"))
         .otherwise(F.concat(F.lit("v"), (F.col("id") % 997).cast("string"))).alias("src"),
        F.concat(F.lit("v"), ((F.col("id") * 7919) % 19997).cast("string")).alias("dst"))
    e = e.unionByName(spark.createDataFrame([("v1", "hub"), ("v2", "hub")], "src string, dst string"))
    g = rank.prepare(e, partitions=8, hub_min_edges=0)
    assert g.hot is not None
    hubs = g.hot_keys.collect()
    assert 1 <= len(hubs) <= 2 * 8
    sizes = [r["count"] for r in g.cold.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 2 * (sum(sizes) / len(sizes))
    split, _ = rank.iterate(g)
    got = {r.id: r.rank for r in rank.decode(g, split).collect()}
    g.release()
    whole = as_dict(rank.pagerank(e, partitions=8, hub_min_edges=10**12))
    assert got.keys() == whole.keys()
    for k in whole:
        assert got[k] == pytest.approx(whole[k], rel=1e-12)

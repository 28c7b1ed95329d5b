"""The map of a link graph against a plain search, and its laws."""

from __future__ import annotations

import random

import pytest

from linkrank.operators import regions


def plain_regions(edges, vertices):
    """Regions by a search from every vertex."""
    def reach_from(starts, ways):
        seen, todo = set(starts), list(starts)
        while todo:
            for v in ways.get(todo.pop(), ()):
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        return seen

    out, back = {}, {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
    core, placed = set(), set()
    for v in sorted(vertices):
        if v not in placed:
            mine = reach_from([v], out) & reach_from([v], back)
            placed |= mine
            core = mine if len(mine) > len(core) else core
    both = {v: out.get(v, set()) | back.get(v, set()) for v in vertices}
    sets = [("core", core), ("in", reach_from(core, back)), ("out", reach_from(core, out)), ("side", reach_from(core, both))]
    return {v: next((name for name, ids in sets if v in ids), "apart") for v in vertices}


def cycle(*ids):
    return list(zip(ids, ids[1:] + ids[:1]))


GRAPHS = {
    "no links but a self-loop": ([(5, 5)], [3, 1, 2]),
    "two cycles of one size": (cycle(7, 8, 9) + cycle(4, 5, 6) + [(6, 7)], [1]),
    # The busiest vertex lies in a small core; larger ones lie before, behind and apart from it.
    "larger cores elsewhere": (cycle(1, 2) + [(i, 1) for i in range(20, 28)] + [(1, i) for i in range(30, 38)]
                               + cycle(*range(40, 44)) + [(43, 1)] + cycle(*range(50, 55)) + [(2, 50)]
                               + cycle(*range(60, 66)), []),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_small_graphs(spark, name):
    edges, more = GRAPHS[name]
    vertices = {v for e in edges for v in e} | set(more)
    links = spark.createDataFrame(edges * 2, "src long, dst long")
    got = regions.bow_tie(links, spark.createDataFrame([(v,) for v in vertices], "id long")).collect()
    assert {r.id: r.region for r in got} == plain_regions(edges, vertices) and len(got) == len(vertices)


def test_random_graph_and_its_reverse(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(300)]
    vertices = spark.range(125)
    links = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.region for r in regions.bow_tie(links, vertices).collect()}
    assert got == plain_regions(edges, range(125))
    back = {r.id: r.region for r in regions.bow_tie(links.selectExpr("dst as src", "src as dst"), vertices).collect()}
    assert back == {v: {"in": "out", "out": "in"}.get(region, region) for v, region in got.items()}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    assert regions.bow_tie(empty, empty.selectExpr("src as id")).count() == 0


def test_reach_of_the_busiest_core_is_searched_once(spark, monkeypatch):
    """What the busiest vertex leads to is also what its core leads to."""
    searches, search = [], regions.reached
    monkeypatch.setattr(regions, "reached", lambda g, start: searches.append(g) or search(g, start))
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (2, 1), (4, 1), (3, 5), (4, 6), (7, 5)], "src long, dst long")
    got = {r.id: r.region for r in regions.bow_tie(links, spark.range(1, 9)).collect()}
    assert got == {1: "core", 2: "core", 3: "core", 4: "in", 5: "out", 6: "side", 7: "side", 8: "apart"}
    assert len(searches) == 3

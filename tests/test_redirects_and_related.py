"""Redirects followed to their end, and related pages against all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from linkrank.operators import redirects
from linkrank.operators.related import related_pages
from linkrank.plans import crawl


def test_chains_and_cycles_of_any_length(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(100)]
    cycle = [(f"r{i:02}", f"r{(i + 1) % 37:02}") for i in range(37)]
    rows = chain + cycle + [("to cycle", "r20"), ("and on", "to cycle"), ("self", "self"), ("to self", "self"),
                            ("two", "x"), ("two", "c099"), ("two", "c099"), ("é", "𝄞")]
    got = dict(map(tuple, redirects.final_pages(spark.createDataFrame(rows, "src string, dst string")).collect()))
    want = {name: "c100" for name, _ in chain} | {name: "r00" for name, _ in cycle}
    assert got == want | {"to cycle": "r00", "and on": "r00", "self": "self", "to self": "self", "two": "c100", "é": "𝄞"}


@pytest.mark.parametrize("most_chars", [0, 10**6])
def test_both_ends_are_replaced(spark, monkeypatch, most_chars):
    monkeypatch.setattr(redirects, "MOST_CHARS", most_chars)
    pages = spark.createDataFrame([("a", "b")], "name string, page string")
    links = spark.createDataFrame([(1, "a", "c"), (2, "c", "a"), (3, "a", "b"), (4, "c", "d")], "line_id long, src string, dst string")
    got = {(r.line_id, r.src, r.dst) for r in redirects.with_pages(links, pages).collect()}
    assert got == {(1, "b", "c"), (2, "c", "b"), (3, "b", "b"), (4, "c", "d")}


def all_scores(edges):
    """For each page, the scores of all pages that share a link with it."""
    into, out = defaultdict(set), defaultdict(set)
    for a, b in edges:
        if a != b:
            into[b].add(a)
            out[a].add(b)
    scores = {}
    for a in into:
        for b in {b for s in into[a] for b in out[s]} - {a}:
            scores.setdefault(a, {})[b] = len(into[a] & into[b]) / (len(into[a]) * len(into[b])) ** 0.5
    return scores


def share_of_best(rows, edges):
    """The listed scores' share of the best possible, having checked each score."""
    scores, listed = all_scores(edges), defaultdict(set)
    for r in rows:
        assert r.score == pytest.approx(scores[r.id][r.related_id])
        listed[r.id].add(r.related_id)
    assert all(len(v) <= 10 for v in listed.values()) and sum(map(len, listed.values())) == len(rows)
    return sum(r.score for r in rows) / sum(sum(sorted(s.values())[-10:]) for s in scores.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_related_pages_of_the_crawl(spark, tables, folder):
    base = str(tables / folder)
    edges = [(r.src_id, r.dst_id) for r in spark.read.parquet(f"{base}/link_edges.parquet").collect() if r.dst_id is not None]
    assert share_of_best(crawl.crawl_related_pages(spark, base).collect(), edges) >= 0.97


def test_pages_that_share_hubs(spark):
    """Three pages link to half of all others each, a third of the links comes from one more."""
    rng = random.Random(6)
    edges = [(-1, i) for i in range(900)] + [(-h, i) for h in (2, 3, 4) for i in range(900) if rng.random() < 0.5]
    edges += [(rng.randrange(900), rng.randrange(900)) for _ in range(400)]
    assert share_of_best(related_pages(spark.createDataFrame(edges, "src long, dst long")).collect(), edges) >= 0.95

"""Link suggestions equal a plain search over all pages and foresee more links than popularity does."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from linkrank.operators import suggest
from linkrank.plans import crawl


def plain(links, group, k):
    inside, anywhere = Counter((group[s], d) for s, d in links), Counter(d for _, d in links)
    found = {}
    for src in {s for s, _ in links}:
        score = lambda d: inside[group[src], d] + suggest.FROM_ANYWHERE * anywhere[d]
        free = [d for d in group if d != src and (src, d) not in links]
        found[src] = sorted(free, key=lambda d: (-score(d), d))[:k]
    return found


@pytest.mark.parametrize("short_list", [3, 1000])
def test_suggestions_match_a_plain_search(spark, monkeypatch, short_list):
    monkeypatch.setattr(suggest, "SHORT_LIST", short_list)
    rng = random.Random(5)
    links = {(0, d) for d in range(1, 28)} | {(rng.randrange(30), rng.randrange(30)) for _ in range(120)}
    links = {(s, d) for s, d in links if s != d}
    group = {i: "ab"[i % 2] for pair in links for i in pair}
    got = suggest.suggest_links(spark.createDataFrame(sorted(links), "src long, dst long"),
                                spark.createDataFrame(sorted(group.items()), "id long, group string"), 5)
    lists = {}
    for r in got.orderBy("src", "position").collect():
        lists.setdefault(r.src, []).append(r.dst)
    want = {s: found for s, found in plain(links, group, 5).items() if found}
    assert lists == want and len(want[0]) < 5


def test_groups_follow_the_category_and_then_the_neighbours(spark):
    links = spark.createDataFrame([(1, 2), (3, 1), (3, 2), (4, 5)], "src long, dst long")
    known = spark.createDataFrame([(1, "place"), (2, "place"), (3, None), (9, "work")], "id long, category string")
    assert dict(suggest.groups_by_links(links, known).collect()) == {1: "place", 2: "place", 3: "place", 4: "", 5: ""}


def test_later_links_change_nothing_and_many_are_foreseen(spark, tables, scratch):
    base, report = str(tables / "sf0.01"), str(scratch / "report")
    rows = crawl.link_suggestions(spark, base, report=report).collect()
    counts = dict(spark.read.parquet(report).collect())
    assert counts["suggested"] >= 1.2 * counts["suggested_by_popularity"] > 0
    links = spark.read.parquet(f"{base}/link_edges.parquet")
    links.where("found_at < timestamp '2026-10-01 00:00:00'").write.parquet(str(scratch / "link_edges.parquet"))
    spark.read.parquet(f"{base}/resources.parquet").write.parquet(str(scratch / "resources.parquet"))
    assert sorted(crawl.link_suggestions(spark, str(scratch)).collect()) == sorted(rows)

"""Queries without an exact SQL statement, checked against brute force or their error bounds."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from linkrank.plans.sql import load_sql

from compare import duck

FOLDER = os.environ.get("LINKRANK_ANALYTICS_FOLDER", "sf0.001")


@pytest.fixture(scope="module")
def base(tables):
    return tables / FOLDER


@pytest.fixture(scope="module")
def edges(base):
    _, rows = duck(base, load_sql("extract_edges"))
    return rows  # (line_id, src, dst)


def _by_dump(base):
    sql = load_sql("extract_edges").replace("SELECT line_id, src, dst FROM edges",
                                            "SELECT dump_id, src, dst FROM edges")
    return duck(base, sql)[1]


def _quantile_ok(values, q, v, rel=0.0):
    n = len(values)
    le = sum(1 for x in values if x <= v * (1 + rel))
    lt = sum(1 for x in values if x < v * (1 - rel))
    return le >= (q - 0.01) * n and lt <= (q + 0.01) * n and any(
        math.isclose(x, v, rel_tol=max(rel, 1e-12)) for x in values)


def test_heavy_hitters_undercount_by_bounded_amount(spark):
    from linkrank.operators import sketches

    rows = [(f"k{i % 7}" if i % 3 else f"u{i}",) for i in range(5000)]
    df = spark.createDataFrame(rows, "item string").repartition(3)
    exact = defaultdict(int)
    for (x,) in rows:
        exact[x] += 1
    got = sketches.heavy_hitters(df, "item", 5, counters=20).collect()
    for r in got:
        assert exact[r.item] - 5000 / 21 <= r.est <= exact[r.item]


def _solve(edges, teleport, vertices):
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    deg = defaultdict(int)
    for _, s, _ in edges:
        deg[s] += 1
    m = np.zeros((n, n))
    for _, s, d in edges:
        m[idx[d], idx[s]] += 1.0 / deg[s]
    sinks = np.array([1.0 if deg[v] == 0 else 0.0 for v in vertices])
    # r = 0.85 (M r + (sinks . r) t) + 0.15 t, with t the teleport vector
    a = np.eye(n) - 0.85 * (m + np.outer(teleport, sinks))
    return np.linalg.solve(a, 0.15 * teleport)


def test_category_classifier_laws(spark, tables):
    from linkrank.plans import crawl

    base = tables / "sf0.01"
    report = crawl.category_classifier_accuracy(spark, str(base)).first()
    assert report.heldout > 0 and report.trained > 0
    assert report.heldout_accuracy >= 2 * report.majority_share
    _, ids = duck(base, "SELECT src_id FROM link_edges UNION SELECT dst_id FROM link_edges "
                        "WHERE dst_id IS NOT NULL")
    _, cats = duck(base, "SELECT resource_id, category FROM resources WHERE category IS NOT NULL")
    labeled = {i for i, _ in cats}
    want = {i for (i,) in ids} - labeled
    rows = crawl.category_classifier(spark, str(base)).collect()
    assert {r.id for r in rows} == want and len(rows) == len(want)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert {r.category for r in rows} <= {c for _, c in cats}


def test_link_prediction_scores_every_absent_reverse(spark, tables):
    from linkrank.plans import crawl

    base = tables / "sf0.01"
    _, want = duck(base, """
        WITH p AS (SELECT DISTINCT src_id AS s, dst_id AS d FROM link_edges
                   WHERE dst_id IS NOT NULL AND src_id <> dst_id)
        SELECT d, s FROM p WHERE (d, s) NOT IN (SELECT s, d FROM p)""")
    rows = crawl.link_prediction(spark, str(base)).collect()
    assert sorted((r.src, r.dst) for r in rows) == sorted(want)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    report = crawl.link_prediction_accuracy(spark, str(base)).first()
    assert report.heldout > 0 and report.trained > 0
    assert 0.0 <= report.heldout_auc <= 1.0

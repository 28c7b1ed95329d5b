"""Whitening against numpy's own eigenvectors, and rows that have no direction."""

from __future__ import annotations

import numpy as np
import pytest

from linkrank.llm import whitening
from linkrank.llm.queries import whitened_embeddings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_match_numpy(spark, tables, folder):
    folder = str(tables / folder)
    source = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
              if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)}
    x = np.floor(1024 * np.array(list(source.values()), float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1])
    rows = whitened_embeddings(spark, folder).collect()
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(got) == len(rows) == 8 * n
    table = np.array([[got[i, c].whitened for c in range(1, 9)] for i in source])
    assert np.abs(table * np.sign((table * want).sum(axis=0)) - want).max() < 1e-9
    deviations = ((n * x - sums)**2).sum(axis=1)
    for i, deviation in zip(source, deviations.tolist()):
        assert (got[i, 1].n, got[i, 1].deviation) == (n, deviation)
    assert [got[rows[0].vec_id, c].explained for c in range(1, 9)] == pytest.approx((values[:-9:-1] / values.sum()).tolist())
    assert rows[0].identity_error < 1e-9


@pytest.mark.parametrize("blocks", [(4096, 1024), (7, 2)])
def test_odd_vectors(spark, monkeypatch, blocks):
    monkeypatch.setattr(whitening, "ROWS", blocks[0])
    monkeypatch.setattr(whitening, "COLUMNS", blocks[1])
    nan, inf = float("nan"), float("inf")
    rng = np.random.default_rng(2)
    good = [[*map(float, rng.normal(size=3)), 5.0] for _ in range(40)]
    odd = [None, [], [1.0, None, 1.0, 1.0], [nan] * 4, [inf, 0.0, 0.0, 0.0], [1.0, 2.0]]
    # "index" and "whitened" clash with the operator's own names.
    rows = [(i % 30, v, "x") for i, v in enumerate(good + good[:5] + odd)]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, label string").repartition(5)
    found = whitening.whiten(df, "v", 8)
    assert found.n == found.rows.count() == 45 and len(found.explained) == 3  # one entry never varies
    assert sum(found.explained) == pytest.approx(1)
    assert whitening.identity_error(found.rows, 3) < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    assert [r.whitened for r in whitening.whiten(df, "v", 8).rows.collect()] == [[], []]
    assert whitening.whiten(df.limit(0), "v", 8).rows.count() == 0

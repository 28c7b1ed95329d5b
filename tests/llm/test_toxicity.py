"""The toxicity network: its gradient, texts in parts, and labels that training never saw. Texts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from linkrank.llm import toxicity
from linkrank.llm.queries import toxicity_scores


@pytest.fixture(scope="module")
def weights():
    texts = [" ".join(["plain", "words", "only"] * 9 + ["lousyhead"] * (i % 2)) for i in range(8)]
    return toxicity.fit(texts, np.arange(8) % 2 == 1, steps=60, at_once=8)


def test_gradient_matches_differences(weights):
    rng = np.random.default_rng(3)
    wide = {name: w.astype(float) for name, w in weights.items()}
    x = rng.normal(size=(5, 3, toxicity.SIZE))
    there = np.arange(5)[:, None] < np.array([5, 3, 1])
    error, kept = rng.normal(size=3), {}
    toxicity.forward(wide, x, there, kept)
    grad, of_x = toxicity.backward(wide, kept, error)
    loss = lambda: toxicity.forward(wide, x, there) @ error
    for array, g in [(wide[name], grad[name]) for name in grad] + [(x, of_x)]:
        for _ in range(4):
            at = tuple(rng.integers(array.shape))
            before, ends = array[at], []
            for step in (1e-2, -1e-2):
                array[at] = before + step
                ends.append(loss())
            array[at] = before
            assert g[at] == pytest.approx((ends[0] - ends[1]) / 2e-2, rel=0.02, abs=2e-3)


def test_every_window_of_a_long_text_counts(weights):
    for place in (0, 70, 1234, 4999):
        words = ["plain"] * 5000
        words[place] = "lousyheads"  # a form that training never saw
        scores = toxicity.score_texts(weights, [" ".join(words), None, "", "?!", "plain words"], most_words=500)
        assert scores[0] > 0.7 > 0.3 > scores[4] and (scores[1:4] == 0).all()


def test_tables_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, None, "s")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, True), (2, None)], "doc_id long, toxic boolean")
    assert [r.score for r in toxicity.score_toxicity(docs, labels).collect()] == [0.0] * 3
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0


def test_labels_that_training_never_saw(spark, tables):
    folder = str(tables / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    alarms = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) >= 0.88 * len(caught) > 50 and sum(alarms) <= 0.02 * len(alarms)

"""Runs of repeated words against a plain search over all distances. All texts are made up."""

from __future__ import annotations

import random
import re

from linkrank.llm.repeats import collapse_runs, find_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = "".join("x" if words[i] == words[i - q] else " " for i in range(q, len(words)))
        for m in re.finditer(f"x{{{max(q, 12 - q)},}}", same):
            found.setdefault((m.start(), m.end() - m.start() + q), q)
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        words = [str(rng.randint(1, rng.choice((1, 2, 3, 5)))) for _ in range(rng.randint(0, 80))]
        if words and rng.random() < 0.6:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randint(2, 9)
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)] + words[:rng.randint(0, 40)]
        assert find_runs(words) == plain_runs(words), words


def test_long_repeats_take_time_in_proportion():
    assert find_runs(["no"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs("a b c d e f g h".split() * 25_000) == [(0, 200_000, 8)]


def test_collapsed_texts_keep_one_period(spark):
    rows = [(1, "so " * 20 + "end"), (1, "so " * 20 + "end"), (2, None), (3, ""), (4, " a\n b c "), (None, "x y " * 6)]
    docs = spark.createDataFrame([(i, t, "r") for i, t in rows], "doc_id long, text string, runs string")
    got = {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in collapse_runs(docs).collect()}
    assert got == {(1, ((0, 20, 1),), "so end"), (2, (), ""), (3, (), ""), (4, (), "a b c"), (None, ((0, 12, 2),), "x y")}
    assert collapse_runs(docs).count() == 6 and collapse_runs(docs.limit(0)).count() == 0

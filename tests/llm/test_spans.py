"""Spans of texts with very many matches, and their digests, equal those of Python's own patterns."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from linkrank.llm import personal_data, spans

SHORT = {"word": r"[a-z]+", "number": r"[0-9]+"}


def listed(text, patterns):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(patterns.items())
             for m in re.finditer(p, text)]
    return ",".join(name for *_, name in sorted(found))


def test_spans_and_digests_match_python(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab1 文🙂.") for _ in range(n)) for n in (1, 2, 3, 9, 10, 50, 30_000)] + ["", "...", None]
    rows = spans.with_spans(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text", SHORT, "found")
    for r in rows.select("id", spans.in_order(F.col("found"), tuple(SHORT)).alias("list"),
                         spans.digest(F.col("found"), tuple(SHORT)).alias("digest")).collect():
        want = listed(texts[r.id] or "", SHORT)
        assert r.list == want and r.digest == hashlib.sha256(want.encode()).hexdigest()


def test_only_spans_that_touch_no_base_span_stay(spark):
    rng = random.Random(4)
    span = lambda n: sorted((a, a + rng.randint(1, 9), "k", "v") for a in rng.sample(range(3_000), n))
    cases = [(span(m), span(n)) for m, n in ((0, 3), (3, 0), (1, 1), (40, 4), (200, 100))]
    rows = spark.createDataFrame([(i, e, b) for i, (e, b) in enumerate(cases)],
                                 f"id int, extra array<{spans.SPAN}>, base array<{spans.SPAN}>")
    for r in rows.select("id", spans.without_overlaps(F.col("extra"), F.col("base")).alias("left")).collect():
        extra, base = cases[r.id]
        assert [tuple(s) for s in r.left] == [e for e in extra if not any(e[0] < b[1] and b[0] < e[1] for b in base)]


def test_a_text_with_very_many_addresses_is_searched_whole(spark):
    """The addresses are made up for the test."""
    text = "".join(f"u{i}@host{i % 7}.org " for i in range(40_000))
    found = personal_data.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().found
    assert [(s.start, s.end, s.value) for s in found] == [(m.start(), m.end(), m[0]) for m in re.finditer(r"\S+", text)]
    assert all(s.before == text[max(0, s.start - 30):s.start] for s in found[::997])

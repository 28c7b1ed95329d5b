"""Splitting triple lines and reading rank lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkrank.sources import triples

TRIPLE_CASES = [
    ("<a> <p> <b> .", ("<a>", "<b>")),
    ("<a>\t<p>   <c> .", ("<a>", "<c>")),
    ("<a> <p> <b> .", ("<a>", "<b>")),
    ("<a> <p>　<b> .", ("<a>", "<b>")),
    ("<a>\x1f<p>\x1c<b> .", ("<a>", "<b>")),
    (" <a> <p> <b> .", ("", "<p>")),
    ('<a> <p> "two words"@en .', ("<a>", '"two')),
    ("<a> <p> <b>.", ("<a>", "<b>.")),
    ("# a comment line", ("#", "comment")),
    ("<a> <p> ", ("<a>", "")),
    ("<a> <p> <b> .\r", ("<a>", "<b>")),
    ("<a> <p>", None),
    ("", None),
    ("   ", None),
]


def test_triple_lines_split_like_the_rank_jobs(spark):
    rows = [(i, v) for i, (v, _) in enumerate(TRIPLE_CASES)]
    lines = spark.createDataFrame(rows, "line_id bigint, value string")
    got = {r.line_id: (r.src, r.dst) for r in triples.extract_edges(lines, "drop").collect()}
    for i, (_, want) in enumerate(TRIPLE_CASES):
        assert got.get(i) == want


def test_malformed_line_fails_naming_its_line_id(spark):
    lines = spark.createDataFrame([(7, "<a> <p> <b> ."), (41, "<a> <p>")], "line_id bigint, value string")
    with pytest.raises(PySparkException, match="line_id 41"):
        triples.extract_edges(lines).collect()


def test_malformed_lines_report_piece_counts(spark):
    lines = spark.createDataFrame([(1, 1, 1, ""), (2, 1, 2, "   "), (3, 1, 3, "<a> <p>"),
                                   (4, 1, 4, "<a> <p> <b> ."), (3, 1, 3, "<a> <p>")],
                                  "line_id bigint, dump_id bigint, line_no bigint, value string")
    got = {r.line_id: r.pieces for r in triples.malformed_lines(lines).collect()}
    assert got == {1: 1, 2: 2, 3: 2}


def test_redelivered_copies_count_once(spark):
    lines = spark.createDataFrame([(1, "<a> <p> <b> ."), (1, "<a> <p> <b> ."), (2, "<a> <p> <b> .")],
                                  "line_id bigint, value string")
    assert triples.extract_edges(lines).count() == 2


RANK_CASES = [
    ('<<a>> <hasRank> "0.5" .', ("a", 0.5)),
    ('\t<<b>> <hasRank> "0.9" . tail', ("b", 0.9)),
    ('<<g>> <hasRank> "0.0" .', ("g", 0.0)),
    ('<<k>> <hasRank> "12345678901.5" .', ("k", 12345678901.5)),
    ('x <<c>> <hasRank> "7.0" .', "no_match"),
    ('<d> <hasRank> "8.0" .', "no_match"),
    ('<<e>> <hasRank> "1e3" .', "no_match"),
    ('<<f>> <hasRank> "-1.0" .', "no_match"),
    ("<a>,0.575", "no_match"),
    ("('<a>', 0.575)", "no_match"),
    ("", "no_match"),
    ('<<h>> <hasRank> "1.2.3" .', "bad_number"),
    ('<<h>> <hasRank> "." .', "bad_number"),
]


def test_white_space_is_exactly_pythons(spark):
    import sys

    from linkrank.functions import text

    cps = [c for c in range(0x3100) if not 0xD800 <= c <= 0xDFFF]
    rows = [(c, "a" + chr(c) + "b") for c in cps]
    df = spark.createDataFrame(rows, "cp int, value string")
    got = {r.cp: (r.n, r.three, r.stripped)
           for r in df.select("cp", F.size(text.split_pieces(F.col("value"), -1)).alias("n"),
                              text.has_three_pieces(F.concat(F.col("value"), F.col("value")))
                              .alias("three"),
                              text.strip_ws(F.substring("value", 2, 1)).alias("stripped")).collect()}
    for c in cps:
        ws = chr(c).isspace()
        assert got[c][0] == (2 if ws else 1), hex(c)
        assert got[c][1] == ws, hex(c)
        assert (got[c][2] == "") == ws, hex(c)
    assert sys.maxunicode > 0x3100

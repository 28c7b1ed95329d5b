"""Scoring absent links reads and folds the links once, however often the model looks at them."""

from __future__ import annotations

from linkrank.operators import predict


def test_scores_and_report_do_not_read_the_links_again(spark, scratch):
    path = str(scratch / "links")
    (spark.range(2_000).selectExpr("id % 97 as src", "(id * 31 + 7) % 101 as dst",
                                   "timestamp_seconds(1780000000 + id * 60) as found_at")
     .where("src != dst").write.parquet(path))
    categories = spark.range(101).selectExpr("id", "if(id % 2 = 0, 'place', 'person') as category")
    links = spark.read.parquet(path)
    assert links.inputFiles()
    found = predict.reverse_links(links, categories)
    assert not found.scores.inputFiles()
    assert not found.report.inputFiles()
    pairs = {(r.src, r.dst) for r in links.select("src", "dst").distinct().collect()}
    absent = {(b, a) for a, b in pairs} - pairs
    assert {(r.src, r.dst) for r in found.scores.collect()} == absent

"""Jobs read their input afresh, keep their records apart, and name what they could not finish."""

from __future__ import annotations

import pytest

from linkrank.operators import rank
from linkrank.plans import dump

LINKS = [(1, "a p b ."), (2, "b p a ."), (3, "b p c ."), (4, "c p a .")]


def write_lines(spark, folder, rows):
    (spark.createDataFrame([(i, 1, i, v) for i, v in rows], "line_id long, dump_id long, line_no long, value string")
     .coalesce(1).write.mode("overwrite").parquet(f"{folder}/triple_lines.parquet"))


def test_a_replaced_table_gives_its_new_rows(spark, scratch):
    write_lines(spark, scratch, LINKS[:2])
    assert dump.extract_edges(spark, str(scratch)).count() == 2
    write_lines(spark, scratch, LINKS)
    assert dump.extract_edges(spark, str(scratch)).count() == 4


def test_resuming_after_a_change_ranks_the_new_table(spark, scratch):
    write_lines(spark, scratch, LINKS[:2])
    dump.rank_resume(spark, str(scratch)).collect()
    write_lines(spark, scratch, LINKS)
    got = {r.id: r.rank for r in dump.rank_resume(spark, str(scratch)).collect()}
    want = {r.id: r.rank for r in dump.rank_bag(spark, str(scratch)).collect()}
    assert got == pytest.approx(want)


def test_state_refuses_other_settings_and_serves_fewer_rounds(spark, scratch):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "a")], "src string, dst string")
    ranks = lambda df: {r[0]: r[1] for r in df.collect()}
    state = str(scratch / "state")
    ranks(rank.pagerank_resumable(edges, state, rounds=5))
    assert ranks(rank.pagerank_resumable(edges, state, rounds=2)) == pytest.approx(ranks(rank.pagerank(edges, rounds=2)))
    with pytest.raises(rank.OtherState):
        rank.pagerank_resumable(edges, state, damping=0.5)
    with pytest.raises(rank.OtherState):
        rank.pagerank_resumable(edges.where("src <> 'c'"), state)


def test_partitions_follow_the_links_alone(spark):
    assert rank.loop_partitions(spark, 500 * rank.EDGES_PER_PARTITION) == 500

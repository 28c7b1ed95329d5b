"""Releases replace each other as a whole, and jobs leave the tables that they promise."""

from __future__ import annotations

import pytest

from linkrank.operators import rank
from linkrank.plans import crawl, dump, release, snapshots
from linkrank.sinks import releases


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_failed_release_leaves_the_earlier_one(spark, scratch):
    path = str(scratch / "tables")
    with pytest.raises(FileNotFoundError):
        releases.read(spark, path, "numbers")
    assert releases.publish(spark, path, lambda write: write(spark.range(3), "numbers")) == 1

    def broken(write):
        write(spark.range(9), "numbers")
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError, match="lost"):
        releases.publish(spark, path, broken)
    assert rows(releases.read(spark, path, "numbers")) == [(0,), (1,), (2,)]
    assert releases.publish(spark, path, lambda write: write(spark.range(1), "numbers")) == 2
    assert rows(releases.read(spark, path, "numbers")) == [(0,)]


def test_the_next_release_compares_with_the_lines_of_the_last(spark, tables, scratch):
    base, path = str(tables / "sf0.001"), str(scratch / "release")
    first = {r.id: r for r in release.rank_release(spark, base, output=path).collect()}
    assert {r.status for r in first.values()} == {"new", "lost", "kept"}
    second = {r.id: r for r in release.rank_release(spark, base, previous_run=None, output=path).collect()}
    assert set(second) == {i for i, r in first.items() if r.rank is not None}
    assert all(r.rank == pytest.approx(first[i].rank) for i, r in second.items())
    kept = [r for r in second.values() if r.status == "kept"]
    assert kept and all(r.previous_rank == pytest.approx(r.rank) for r in kept)
    assert not any(i.startswith("<") and i.endswith(">") and ">" not in i[1:-1] and len(i) > 2
                   for i, r in second.items() if r.status == "new")
    assert rows(releases.read(spark, path, "malformed_lines")) == rows(dump.malformed_lines(spark, base))


def test_repeats_given_as_a_number_count_like_repeated_rows(spark):
    links = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "a"), ("c", "a"), ("c", "b")]
    bag = spark.createDataFrame(links, "src string, dst string")
    counted = bag.groupBy("src", "dst").count()
    assert dict(rank.pagerank(counted, times="count").collect()) == pytest.approx(dict(rank.pagerank(bag).collect()))


@pytest.mark.parametrize("job", [crawl.crawl_rank_bag, snapshots.link_snapshot_current, dump.malformed_lines,
                                 ])
def test_jobs_write_their_tables_and_replace_earlier_ones(spark, tables, scratch, job):
    path = str(scratch / "table")
    spark.range(5).write.parquet(path)
    returned = job(spark, str(tables / "sf0.001"), path)
    assert returned.count() > 0 and rows(spark.read.parquet(path)) == rows(returned)

"""Looking up one word of the keyword index."""

from __future__ import annotations

from linkrank.operators import search


def test_a_lookup_reads_only_its_own_folder(spark, scratch):
    links = spark.createDataFrame([(1, 7, "ÉTÉ, in Rome!"), (1, 7, "  été"), (2, 7, "(été)"), (3, 8, "rome2"), (3, 9, "Rome_x"),
                                   (4, None, "rome"), (5, 9, None), (5, 9, "- ")]
                                  + [(i, i, f"word{i} rome") for i in range(20, 60)], "src long, dst long, anchor string")
    path = str(scratch / "index")
    search.write_index(search.anchor_words(links), path, bucket_rows=10)
    folders = {f.parent for f in (scratch / "index").rglob("*.parquet")}
    assert len(folders) > 5
    got = lambda word: {(r.id, r.links) for r in search.look_up(spark, path, word).collect()}
    assert got("été") == got("ÉTÉ") == {(7, 2)} and got("rome2") == {(8, 1)} and got("nothing") == set()
    assert got("Rome") == {(7, 1), (9, 1)} | {(i, 1) for i in range(20, 60)}
    mine = {f.rsplit("/", 1)[0].removeprefix("file:") for f in
            search.look_up(spark, path, "été").selectExpr("input_file_name() as f").toPandas()["f"]}
    for folder in folders:
        if not any(name.endswith(str(folder)) for name in mine):
            for file in folder.glob("*.parquet"):  # made unreadable, so that reading it would fail
                file.write_bytes(b"not a table")
                (folder / f".{file.name}.crc").unlink(missing_ok=True)
    assert {(r.id, r.links) for r in spark.read.schema("word string, id long, links long, buckets int, bucket int").parquet(path)
            .where(search.is_word("été")).select("id", "links").collect()} == {(7, 2)}

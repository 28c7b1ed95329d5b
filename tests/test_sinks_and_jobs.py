"""File sinks and the command-line jobs."""

from __future__ import annotations

import ast
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from linkrank.sinks import files

# Ids with characters that need quoting or escaping; made up for the test.
ODD_IDS = [("<a,b>", 0.5), ("<it's>", 1.25), ('<say "hi">', 0.3), ("<back\\slash>", 2.0),
           ("<Ünïcödé>", 0.7), ("<big>", 12345678901.25)]


def test_csv_round_trip_and_replace(spark, scratch):
    ranks = spark.createDataFrame(ODD_IDS, "id string, rank double")
    path = str(scratch / "csv")
    files.write_ranks_csv(ranks.limit(2), path)
    files.write_ranks_csv(ranks, path)
    back = sorted(tuple(r) for r in files.read_ranks_csv(spark, path).collect())
    assert back == sorted(ODD_IDS)


def test_tuple_text_round_trip_and_no_overwrite(spark, scratch):
    ranks = spark.createDataFrame(ODD_IDS, "id string, rank double")
    path = files.write_ranks_text(ranks, str(scratch), "20260101_000000")
    assert Path(path).name == "output_20260101_000000"
    lines = [ln for f in Path(path).glob("part-*") for ln in f.read_text("utf-8").splitlines()]
    assert sorted(ast.literal_eval(ln) for ln in lines) == sorted(ODD_IDS)
    with pytest.raises(PySparkException):
        files.write_ranks_text(ranks, str(scratch), "20260101_000000")


def _write_dump(scratch: Path, lines: list[str]) -> str:
    folder = scratch / "dump"
    folder.mkdir()
    (folder / "part.nt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


DUMP = ["<a> <p> <b> .", "<a> <p> <b> .", "<a> <p> <c> .", "<b> <p> <c> .", "<c> <p> <a> .",
        "<c> <p> <c> .", "<c> <p> <d> .", "<r> <p> <s> .", "<s> <p> <a> ."]

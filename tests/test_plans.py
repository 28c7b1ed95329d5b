"""Plan checks: the core jobs run as JVM expressions, and scans read only what they need."""

from __future__ import annotations

import pytest

from linkrank.plans import crawl, dump

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def test_rank_job_plans_have_no_python(spark, tables):
    from linkrank.operators import rank

    g = rank.prepare(dump.raw_edges(spark, str(tables / "sf0.001")), dedupe_on="line_id")
    plan = rank.step(g, rank.initial(g))._jdf.queryExecution().executedPlan().toString()
    g.release()
    assert not any(node in plan for node in PYTHON_NODES)


def test_crawl_scan_reads_two_columns(spark, tables):
    df = crawl.crawl_degrees(spark, str(tables / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("[src_id#" in s and "anchor" not in s and "found_at" not in s
                         for s in scans)

"""Writers for rank results and side tables.

All writes go through Spark's file committers, so they work on any Hadoop
file system and a failed job leaves no half-written folder behind as output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from linkrank.functions import text
from linkrank.session import scratch_path

RANK_SCHEMA = StructType([StructField("id", StringType()), StructField("rank", DoubleType())])
# Quotes inside quoted CSV fields are doubled, as in RFC 4180.
CSV_OPTIONS = {"quote": '"', "escape": '"'}


def write_ranks_csv(ranks: DataFrame, path: str) -> None:
    """Headerless ``id,rank`` part files at ``path``, replacing earlier output."""
    ranks.select("id", "rank").write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_ranks_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RANK_SCHEMA).options(**CSV_OPTIONS).csv(path)


def run_stamp(at: dt.datetime | None = None) -> str:
    """``YYYYMMDD_HHMMSS`` of the run start (UTC)."""
    return (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def write_ranks_text(ranks: DataFrame, base: str, stamp: str) -> str:
    """``('id', rank)`` lines in a new folder ``base/output_<stamp>``; fails if it exists."""
    path = f"{base.rstrip('/')}/output_{stamp}"
    (ranks.select(text.rank_tuple_line(F.col("id"), F.col("rank")).alias("value"))
     .write.mode("errorifexists").text(path))
    return path


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """One text line per row of ``column``, replacing earlier output."""
    lines.select(column).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write a Parquet table at ``path``, replacing earlier output, and read it back.

    Without a path it gets a fresh folder, called after ``name``, below the
    shared checkpoint folder.
    """
    path = path or scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_timing(spark: SparkSession, path: str, seconds: float, workers: int, method: str) -> None:
    """Append one timing record ``{elapsed_seconds, workers, method, finished_at}``."""
    record = spark.createDataFrame(
        [(float(seconds), int(workers), method, dt.datetime.now(dt.timezone.utc))],
        "elapsed_seconds double, workers int, method string, finished_at timestamp")
    record.coalesce(1).write.mode("append").json(path)


def rank_triple_table(ranks: DataFrame) -> DataFrame:
    """``(id, entity, value)``: rank-triple lines for the ids of the form ``<entity>``.

    Other ids (empty pieces, literal fragments, comment words) are left out;
    ranks are written in plain digits so that the rank-line reader accepts them.
    """
    entity = text.inner_iri(F.col("id"))
    return (ranks.withColumn("entity", entity)
            .where(F.col("entity").isNotNull() & (F.length("entity") > 0)
                   & ~F.col("entity").contains(">"))
            .select("id", "entity",
                    text.rank_triple_line(F.col("entity"), F.col("rank")).alias("value")))

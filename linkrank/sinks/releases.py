"""Releases: groups of tables that readers see all together, and only when complete.

Every release has a folder of its own below ``path``. Its tables are written
first; then one small record names the folder, and from then on readers get it.
A run that fails before that leaves the earlier release as it was. One run at a
time publishes to a path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "number long, folder string"


def current(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the latest complete release; 0 and None if there is none."""
    try:
        last = spark.read.schema(RECORD).json(f"{path}/published").agg(F.max(F.struct("number", "folder"))).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last["number"], last["folder"]) if last else (0, None)


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table of the latest complete release."""
    folder = current(spark, path)[1]
    if folder is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.parquet(f"{path}/{folder}/{table}")


def publish(spark: SparkSession, path: str, build: Callable[[Callable[[DataFrame, str], DataFrame]], None]) -> int:
    """Publish the tables that ``build`` writes, and return the release's number.

    ``build`` gets a function that takes a DataFrame and a table name, writes
    the table and returns what was written.
    """
    number, folder = current(spark, path)[0] + 1, f"release-{uuid.uuid4().hex}"

    def write(df: DataFrame, table: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{path}/{folder}/{table}")
        return spark.read.schema(df.schema).parquet(f"{path}/{folder}/{table}")

    build(write)
    spark.createDataFrame([(number, folder)], RECORD).coalesce(1).write.mode("append").json(f"{path}/published")
    return number

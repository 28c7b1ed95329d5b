"""Writing an intermediate table once, to the shared folder, and reading it back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import scratch_path

PART = "__part"


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and return the written table.

    Later steps read the files, so a lost executor costs no recomputation and
    every reader sees the same rows. The files go when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def running_totals(rows: DataFrame, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its value over all rows ahead of a row.

    ``order`` names the columns of the global order; rows equal in all of them
    are taken in any order, so include what tells unequal rows apart. The rows
    are range-partitioned and each part adds up its own; only one total per
    part is summed in a single place. Keep ``rows`` narrow: it is written once.
    """
    values = {name: f"__value_{i}" for i, name in enumerate(totals)}
    parts = settle(rows.withColumns({values[n]: v.cast("long") for n, v in totals.items()})
                   .repartitionByRange(*order).withColumn(PART, F.spark_partition_id()))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(PART).agg(*[F.sum(v).alias(v) for v in values.values()])
               .select(PART, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_ahead")
                               for v in values.values()]))
    ahead = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per part: the number of shuffle partitions bounds what is broadcast.
    return (parts.join(F.broadcast(offsets), PART)
            .withColumns({n: F.col(f"{v}_ahead") + F.coalesce(F.sum(v).over(ahead), F.lit(0))
                          for n, v in values.items()})
            .drop(PART, *values.values(), *[f"{v}_ahead" for v in values.values()]))


def join_small(df: DataFrame, small: DataFrame, on: Column, most_rows: int = 100_000) -> DataFrame:
    """Join ``small`` to ``df``, by broadcast only if it has at most ``most_rows`` rows."""
    few = len(small.select(F.lit(1)).take(most_rows + 1)) <= most_rows
    return df.join(F.broadcast(small) if few else small, on)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id and text are not among ``dropped`` (``doc_id``, ``text_key``).

    ``text_key`` is the xxHash of the text; it tells apart rows that share an id.
    """
    dropped = dropped.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("__id"))
                     & F.xxhash64(docs["text"]).eqNullSafe(F.col("__key")), "left_anti")


def once_each(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` with one row for each id and text.

    ``rows`` has ``doc_id`` and ``text_key`` of every document; only texts that
    it shows to be repeated are compared.
    """
    repeated = settle(rows.groupBy("doc_id", "text_key").count().where("count > 1").drop("count"))
    if repeated.isEmpty():
        return docs
    again = repeated.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    copies = docs.join(again, docs["doc_id"].eqNullSafe(F.col("__id"))
                       & (F.xxhash64(docs["text"]) == F.col("__key")), "left_semi")
    return without(docs, repeated).unionAll(copies.dropDuplicates(["doc_id", "text"]))

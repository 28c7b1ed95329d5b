"""A keyword index: for each word, what is linked with it.

The index is a table in ``buckets`` folders. A word's folder follows from the
word alone, and rows are sorted by word, so a lookup opens one folder and skips
most of its files. Frequent words are spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters with their marks, and decimal digits; all else separates words.
WORD = r"([\p{L}\p{M}\p{Nd}]+)"
#: Rows of one folder.
BUCKET_ROWS = 5_000_000


def anchor_words(links: DataFrame) -> DataFrame:
    """``(word, id, links)``: how many sources link to ``dst`` with an anchor that holds the word.

    ``links`` holds ``(src, dst, anchor)``. Words are in lower case.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("anchor", F.lit(WORD), F.lit(1)), F.lower))
    return (links.where(F.col("dst").isNotNull() & F.col("anchor").isNotNull())
            .select(F.explode(words).alias("word"), F.col("dst").alias("id"), "src").distinct()
            .groupBy("word", "id").agg(F.count(F.lit(1)).alias("links")))


def write_index(rows: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Write ``rows``, which have a ``word`` and an ``id``, as an index in the new folder ``path``."""
    rows = rows.persist()
    buckets = 1 + rows.count() // bucket_rows
    (rows.withColumn("buckets", F.lit(buckets)).withColumn("bucket", _bucket(F.col("word"), F.col("buckets")))
     .repartitionByRange("bucket", "word", "id").sortWithinPartitions("bucket", "word", "id")
     .write.partitionBy("buckets", "bucket").parquet(path))
    rows.unpersist()


def _bucket(word: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(word), buckets).cast("int")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an index."""
    return spark.read.parquet(path).drop("buckets", "bucket")


def is_word(word: str) -> Column:
    """Whether a row of an index is of this word, given in any case. Spark reads one folder for it."""
    wanted = F.lower(F.lit(word))
    return (F.col("bucket") == _bucket(wanted, F.col("buckets"))) & (F.col("word") == wanted)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The rows of one word, given in any case."""
    return spark.read.parquet(path).where(is_word(word)).drop("buckets", "bucket")

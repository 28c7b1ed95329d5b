"""Fixed-width vertex keys and hash buckets.

Dump vertices are strings of up to a few thousand characters. The rank loop
shuffles one row per live edge per round, so it runs on fixed-width keys
instead: a string id becomes the pair (64-bit xxHash, 32-bit Murmur3) of
its UTF-8 bytes. The two hashes are independent, so two different ids share
a key with probability about n^2 / 2^97 (below 1e-9 for ten billion ids);
decoding fails loudly if two of the ids that it reads back share a key. It sees
only the id columns that it is given: a collision with an id that occurs in none
of them stays unnoticed.

Integer ids are their own key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, IntegerType, LongType,
                               ShortType, StringType)

INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def is_string(dtype: DataType) -> bool:
    return isinstance(dtype, StringType)


def is_integral(dtype: DataType) -> bool:
    return isinstance(dtype, INTEGRAL)


def key_parts(dtype: DataType, c: Column) -> list[Column]:
    """The key columns of a vertex id column of type ``dtype``."""
    if is_string(dtype):
        return [F.xxhash64(c), F.hash(c)]
    if is_integral(dtype):
        return [c.cast("bigint")]
    raise TypeError(f"vertex ids must be strings or integers, not {dtype.simpleString()}")


def key_width(dtype: DataType) -> int:
    return 2 if is_string(dtype) else 1


def bucket_of(c: Column, n: int) -> Column:
    """Hash bucket in [0, n) of a column, the same placement as ``repartition(n, c)``."""
    return F.pmod(F.hash(c), F.lit(n)).cast("int")


def decode_dictionary(edges: DataFrame, id_cols: list[str], keys: list[str]) -> DataFrame:
    """Map each key to its id: ``(*keys, id)``, from the ids in ``id_cols`` of ``edges``.

    The sets are built with hash-based partial aggregation, so the shuffle
    stays near the number of distinct ids. Two different strings under one
    key stop the job with an error instead of merging two vertices.
    """
    dtype = edges.schema[id_cols[0]].dataType
    sides = [F.struct(*[p.alias(k) for p, k in zip(key_parts(dtype, F.col(c)), keys)],
                      F.col(c).alias("id"))
             for c in id_cols]
    ids = edges.select(F.explode(F.array(*sides)).alias("e")).select("e.*")
    grouped = (ids.where(F.col("id").isNotNull())
               .groupBy(*keys).agg(F.collect_set("id").alias("ids")))
    return grouped.select(
        *keys,
        F.when(F.size("ids") == 1, F.col("ids")[0])
         .otherwise(F.raise_error(F.concat(F.lit("vertex key collision among "),
                                           F.array_join(F.col("ids"), " | "))))
         .cast("string").alias("id"))

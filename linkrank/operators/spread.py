"""Joins of many rows to one row per key, with frequent keys spread over tasks.

An equi-join sends all rows of a key to one task, so a key that holds a third
of the rows makes one task do a third of the work; adaptive execution does not
split such joins when one side comes out of an aggregation. Here the rows of a
frequent key are dealt into pieces, and its single table row is repeated once
per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task takes.
PIECE_ROWS = 100_000
#: Keys that may be split. A key beyond them holds less than one row in so many.
MOST_KEYS = 10_000
#: Rows without a key match nothing; they are dealt into this many pieces.
NULL_PIECES = 1_000


def join_spread(rows: DataFrame, table: DataFrame, key: str, counts: DataFrame,
                how: str = "inner", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Join ``table``, which has one row per ``key``, to ``rows`` (``how``: inner or left).

    ``counts`` holds ``(key, n)``: about how many of ``rows`` have each key, one
    row per key. At most ``MOST_KEYS`` of them are broadcast. A row's piece
    follows from its own values, so a task that runs again deals it alike.
    """
    pieces = (counts.where(F.col(key).isNotNull() & (F.col("n") > piece_rows))
              .orderBy(F.desc("n"), key).limit(MOST_KEYS)
              .select(key, F.ceil(F.col("n") / piece_rows).cast("int").alias("_pieces")))
    of_key = F.coalesce("_pieces", F.when(F.col(key).isNull(), NULL_PIECES), F.lit(1))
    dealt = (rows.join(F.broadcast(pieces), key, "left")
             .withColumn("_piece", F.pmod(F.xxhash64(*rows.columns), of_key).cast("int")).drop("_pieces"))
    repeated = (table.join(F.broadcast(pieces), key, "left")
                .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)))
                .drop("_pieces"))
    return dealt.join(repeated, [key, "_piece"], how).drop("_piece")

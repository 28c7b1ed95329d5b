"""Contiguous shards of near-equal byte size, cut from global running totals.

Documents are taken in ascending ``doc_id``. The bytes of all documents ahead
of one give its place on a line from 0 to the corpus size, and the line is cut
into equal lengths. A document goes where its middle lies, so a shard is off
its target by at most one document.

Defined cases: a null text has no bytes but still its fixed overhead; a null
``doc_id`` comes first; repeated rows are placed one by one; an empty table
gives an empty result; a document larger than a target may leave shards empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.settle import running_totals, settle

OVERHEAD = 16


def shard_plan(docs: DataFrame, shards: int = 40, overhead: int = OVERHEAD) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, bytes_before`` for every document.

    ``size`` is the UTF-8 length of the text plus ``overhead``, ``slot`` the
    document's position within its shard, from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = settle(running_totals(rows, ["doc_id", "size", "text_crc32"],
                                   {"bytes_before": F.col("size"), "position": F.lit(1)}))
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("bytes_before") + F.floor(F.col("size") / 2)
    placed = placed.withColumn("shard", F.least(F.lit(shards - 1),
                                                F.floor(middle / total * shards)).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))  # a row per shard
    return (placed.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("position") - F.col("first")).alias("slot"), "bytes_before"))


def with_shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The documents with their ``shard`` (a column of that name is replaced).

    Only the first id of each shard is looked up, so no text is shuffled. Rows
    that share an id stay together, in the shard of the first of them.
    """
    cuts = (shard_plan(docs, shards).groupBy("doc_id").agg(F.min("shard").alias("shard"))
            .groupBy("shard").agg(F.min("doc_id").alias("first")).collect())  # a row per shard
    shard = F.lit(min((c["shard"] for c in cuts), default=0))
    for cut in sorted((c for c in cuts if c["first"] is not None), key=lambda c: c["first"]):
        shard = F.when(F.col("doc_id") >= cut["first"], cut["shard"]).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))

"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``
and, where named, ``labels.parquet`` or ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import contamination, personal_data, secret_scan
from linkrank.llm.mixture import mix
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.quality import rate_documents
from linkrank.llm.repeats import collapse_runs
from linkrank.llm.settle import settle
from linkrank.llm.shards import shard_plan
from linkrank.llm.spans import digest, in_order
from linkrank.llm.token_counts import token_counts
from linkrank.llm.token_files import read_token_files, write_token_files
from linkrank.llm.toxicity import score_toxicity
from linkrank.llm.whitening import complete, identity_error, whiten
from linkrank.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def good_labels(labels: DataFrame) -> DataFrame:
    """Labelled documents are good if their quality is high and they are not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, by source weights 5, 2, 1."""
    return mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def _spans(found: DataFrame, base: tuple[str, ...], kinds: tuple[str, ...]) -> DataFrame:
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans: Column = F.concat("base", "extra")
    return found.select("doc_id", *map(count, base), digest(F.col("base"), base).alias("base_sha256"),
                        in_order(spans, kinds).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Mail addresses, IP addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return _spans(found, personal_data.KINDS, personal_data.KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random-looking tokens in every document."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return _spans(found, secret_scan.KINDS[:3], secret_scan.KINDS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and the one that is kept."""
    return near_duplicates(_table(spark, folder, "documents"))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document under a 32,000-piece vocabulary."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list every document as read from them."""
    files = write_token_files(_table(spark, folder, "documents"), scratch_path(spark, "tokens"),
                              _tokenizer("byte_bpe_50k.json"))
    return read_token_files(files)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty contiguous shards of near-equal byte size."""
    return shard_plan(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, by its text and its site, and whether it is kept."""
    return rate_documents(_table(spark, folder, "documents"), good_labels(_table(spark, folder, "labels"))).drop("text_key")


def run_report(docs: DataFrame) -> DataFrame:
    """The longest stretch of each text that repeats itself, and digests of all runs and of the text without them."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-best["start"]).alias("start"),
        best["length"].alias("length"), (-best["period"]).alias("period"),
        F.floor(1000 * best["length"] / -best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight strongest directions of all, in steps of 1/1024.

    ``deviation`` is the squared distance from the mean, times the squared
    number of vectors; null if it exceeds a long.
    """
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    vectors = complete(_table(spark, folder, "embeddings"), "embedding").select("vec_id", steps.alias("steps"))
    found = whiten(vectors, "steps", 8)
    rows = settle(found.rows)
    off = identity_error(rows, len(found.explained))
    wide = lambda c: c.cast("decimal(38,0)")
    apart = F.zip_with("steps", F.lit(found.sums).cast("array<long>"), lambda x, s: found.n * x - s)
    deviation = F.aggregate(apart, wide(F.lit(0)), lambda total, c: wide(total + wide(wide(c) * wide(c))))
    return rows.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
                       ).select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
                                "deviation", "whitened",
                                F.get(F.lit(found.explained).cast("array<double>"), F.col("at")).alias("explained"),
                                F.lit(off).alias("identity_error"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labels.

    ``held_out`` marks the documents whose labels, if any, were left out of training.
    """
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    return score_toxicity(_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

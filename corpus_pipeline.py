"""A training corpus from raw documents: rate, deduplicate, decontaminate, mix and shard.

    documents = corpus_pipeline.run(spark, "/data/corpus")

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of the tables (``labels`` and ``benchmark``
are read from it), and returns documents with their own columns; the last adds
``shard``. ``run`` writes each step's result as Parquet below the session's
checkpoint folder and reads it again, so a failure costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.contamination import find_passages, is_contaminated
from linkrank.llm.mixture import mixed
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.quality import rate_documents
from linkrank.llm.queries import good_labels
from linkrank.llm.settle import once_each, settle, without
from linkrank.llm.shards import with_shard


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rated = rate_documents(docs, good_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return without(docs, rated.where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, by the least id, and one row of it."""
    found = settle(near_duplicates(docs))
    return once_each(without(docs, found.where("not kept")), found.where("kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.where(is_contaminated(found["n_hit"], found["n_words"])))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight: some twice, some once, of some sources only a part."""
    return mixed(docs)


def add_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document one of forty shards of near-equal size."""
    return with_shard(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixture", mix_sources),
    ("shards", add_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs

"""Document quality: a text classifier backed by what is known of the site.

A logistic regression on the words and the shape of a text gives its own
evidence. Sites differ, so the evidence is weighed against the share of good
documents at its host and at its path there. Sparse hosts are shrunk towards
the whole corpus, sparse paths towards their host; how strongly follows from how
much hosts really differ (empirical Bayes). Hosts are counted over all documents.

The classifier is fitted on at most ``most_labels`` labelled documents. Defined
cases: a null text is empty, and a text without words is rejected; null hosts
and paths are groups of their own; repeated rows count each; without labels of
both classes every text with words is kept; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.settle import join_small, settle

SLOTS = 2**17
_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> np.ndarray:
    """Hashed feature numbers of a text: its distinct words, and its shape in steps."""
    text = text or ""
    words = text.split()
    if not words:
        return np.empty(0, np.int32)
    plain = _WORD.findall(text.lower())
    shape = {"letters": min(sum(map(len, plain)) / len(text), 1), "upper": sum(w.isupper() for w in words) / len(words),
             "distinct": len(set(words)) / len(words) ** 0.9, "length": min(len(text) / len(words), 20) / 20,
             "size": min(np.log2(len(words) + 1) / 16, 1), "marks": text.count("|") / len(words)}
    names = [*set(plain), *(f"{name} {int(20 * value)}" for name, value in shape.items())]
    return np.unique(np.array([crc32(n.encode("utf-8", "surrogatepass")) % SLOTS for n in names], np.int32))


def fit(rows: list[np.ndarray], good: np.ndarray, rounds: int = 300, least_z: float = 4.0,
        penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression weights, the last one the intercept.

    Only features whose share differs between the classes by ``least_z``
    standard errors take part; all others would be learned by heart. Accelerated
    gradient steps have the length that the data's largest curvature allows.
    """
    n = len(rows)
    slots, owner = np.concatenate(rows), np.repeat(np.arange(n), [len(r) for r in rows])
    seen, seen_good = np.bincount(slots, minlength=SLOTS), np.bincount(slots, good[owner], SLOTS)
    n_good = good.sum()
    share = seen / n
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_good + 1 / (n - n_good)))
    telling = (np.abs(seen_good / n_good - (seen - seen_good) / (n - n_good)) >= least_z * error) & (seen >= 5)
    used = telling[slots]
    slots, owner = slots[used], owner[used]
    dot = lambda w: np.bincount(owner, w[slots], n) + w[SLOTS]
    back = lambda e: np.append(np.bincount(slots, e[owner], SLOTS), e.sum())

    curve = np.append(telling.astype(float), 1.0)
    for _ in range(20):
        curve = back(dot(curve / np.linalg.norm(curve)))
    step = 1 / (0.25 * np.linalg.norm(curve) * 1.05 + penalty * n)
    weights = ahead = np.append(np.zeros(SLOTS), np.log(n_good / (n - n_good)))
    for k in range(rounds):
        miss = good - 1 / (1 + np.exp(-np.clip(dot(ahead), -30, 30)))
        new = ahead + step * (back(miss) - penalty * n * ahead)
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights.astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> np.ndarray | None:
    """Weights fitted on labelled documents: ``labels`` holds ``doc_id`` and ``good``.

    Labels are picked by a hash of their id. None if only one class is there.
    """
    labels = labels.where("doc_id is not null and good is not null").select(F.col("doc_id").alias("id"), "good")
    picked = labels.orderBy(F.xxhash64("id"), "id").limit(most_labels)
    # At most most_labels rows are broadcast, and as many feature lists come back.
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary()),
                 batch.column("good")], ["slots", "good"])

    rows = labelled.select("text", F.col("good").cast("boolean").alias("good")).mapInArrow(
        describe, "slots binary, good boolean").limit(2 * most_labels).collect()
    rows = [r for r in rows if len(r["slots"])]
    if len({r["good"] for r in rows}) < 2:
        return None
    return fit([np.frombuffer(r["slots"], np.int32) for r in rows], np.array([r["good"] for r in rows], float))


def evidence(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``doc_id, text_key, host, path, log_odds`` of being good by the text alone."""
    if weights is None:
        weights = np.append(np.zeros(SLOTS, np.float32), np.float32(30))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [features(t) for t in batch.column("text").to_pylist()]
            odds = [float(weights[s].sum() + weights[-1]) if len(s) else -30.0 for s in slots]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "text_key", "host", "path")), pa.array(odds, pa.float64())],
                ["doc_id", "text_key", "host", "path", "log_odds"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("source").cast("string").alias("host"),
                       F.col("lang").cast("string").alias("path"), "text").mapInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, host string, path string, log_odds double")


def _odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def rate_documents(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """``doc_id, text_key, text_odds, host_rate, path_rate, good, kept`` for every document.

    ``good`` is the probability that text and site give together; documents of
    at least one half are kept.
    """
    rows = settle(evidence(docs, train(docs, labels, most_labels)))
    p = 1 / (1 + F.exp(-F.col("log_odds")))
    paths = settle(rows.groupBy("host", "path").agg(F.sum(p).alias("good"), F.count("*").cast("double").alias("n")))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    whole = hosts.agg(F.sum("host_good").alias("good"), F.sum("host_n").alias("n"), F.count("*").alias("hosts"),
                      F.sum(F.col("host_good") ** 2 / F.col("host_n")).alias("squares")).first()
    n = whole["n"] or 1.0
    share = min(1 - 1e-6, max(1e-6, (whole["good"] or 0.0) / n))
    noise = share * (1 - share)
    # Variance between hosts beyond chance, by moments; without any, hosts tell nothing.
    between = max(0.0, (whole["squares"] or 0.0) / n - share**2 - noise * whole["hosts"] / n)
    strength = min(1e6, max(1.0, noise / max(between, 1e-9) - 1))
    sites = settle(paths.withColumnRenamed("host", "of_host").join(hosts, F.col("of_host").eqNullSafe(F.col("host")))
                   .select("of_host", F.col("path").alias("of_path"), F.col("good").alias("path_good"), "n", "host_good", "host_n"))
    # What a site tells of a document comes from its other documents.
    host_rate = (F.col("host_good") - p + strength * share) / (F.col("host_n") - 1 + strength)
    path_rate = (F.col("path_good") - p + strength * F.col("host_rate")) / (F.col("n") - 1 + strength)
    both = F.col("log_odds") + _odds(F.col("path_rate")) - _odds(F.lit(share))
    good = F.when(F.col("log_odds") <= -30, 0.0).otherwise(1 / (1 + F.exp(-both)))
    return (join_small(rows, sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
            .withColumn("host_rate", host_rate).withColumn("path_rate", path_rate)
            .select("doc_id", "text_key", F.col("log_odds").alias("text_odds"), "host_rate", "path_rate",
                    good.alias("good"), (good >= 0.5).alias("kept")))

"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words: its share by weight of ``total_share``
times the corpus, at most ``most_epochs`` times what it has; what a full source
can't use is shared out again by weight. A source first gives all its documents
as often as its budget holds whole epochs. For the rest of the budget its
documents stand in a random order, by exponential keys divided by a quality
weight (Efraimidis and Spirakis), and are taken from the front until the words
are used up; the document at the edge gives only the words still missing.

Keys come from a hash of seed and document, so reruns agree. Defined cases: a
null source is a source of its own, ordered last; null and blank texts have no
words and are never taken; repeated rows are separate documents; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.settle import join_small, running_totals, settle

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
MARKS = "!*%$&#|<>{}[]\\^~=+_"


def quality_weight(text: Column) -> Column:
    """From 0.1 for texts full of marks to 1 for plain prose."""
    marks = F.length(text) - F.length(F.translate(text, MARKS, ""))
    return F.greatest(F.lit(0.1), 1 - 4 * marks / F.greatest(F.length(text), F.lit(1)))


def sampling_key(seed: int) -> Column:
    """An exponential random number over the document's quality; the smallest keys go first."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.length(text)), 11)
    return -F.log((bits + 0.5) / 2.0**53) / quality_weight(text)


def source_targets(sources: DataFrame, weights: tuple[int, ...], total_share: float,
                   most_epochs: int) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    With sources in the order in which they fill up, the words per weight that
    remain for the others rise as long as sources fill and fall from then on;
    their maximum is the level at which all budgets are used.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most_epochs))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(total_share)
    return (sources.withColumn("turn", turn).withColumn("cap", cap)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("turn") % len(weights) + 1).cast("int")))
            .withColumn("level", (budget - full) / left)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .drop("turn", "cap", "weight", "level"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = 1.5,
        most_epochs: int = 2, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, key, epochs`` for every document.

    ``taken`` counts the words that the mix takes, repeats included.
    """
    rows = docs.select("doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       sampling_key(seed).alias("key"))
    placed = settle(running_totals(rows, ["source", "key", "doc_id", "size"], {"ahead": F.col("size")}))
    sources = settle(source_targets(
        placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("ahead").alias("start")),
        weights, total_share, most_epochs).withColumnRenamed("source", "name"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round("target").cast("long") - F.col("epochs") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("ahead") - F.col("start"))))
    return (join_small(placed, sources, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("epochs", epochs)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + part).alias("taken"), "key", "epochs"))


def mixed(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The documents of the mix, whole, one row for each time that one is taken.

    A document at the edge of a budget stays whole here. Only one threshold per
    source is joined to the documents, so no text is shuffled for the decision.
    """
    plan = mix(docs, seed=seed, **settings)
    edges = settle(plan.groupBy(F.col("source").alias("__name")).agg(
        F.max("epochs").alias("__epochs"),
        F.max(F.when(F.col("taken") > F.col("epochs") * F.col("size"), F.col("key"))).alias("__edge")))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)) > 0
    times = F.col("__epochs") + F.when(sampling_key(seed) <= F.col("__edge"), 1).otherwise(0)
    return (join_small(docs, edges, F.col("source").eqNullSafe(F.col("__name")))
            .where(words).withColumn("__times", times.cast("int")).where("__times > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))

"""Score absent links by how likely they are to appear.

Candidates are the absent reverses of existing links: for a link u -> v whose
reverse v -> u does not exist, the pair (v, u). There are at most as many
candidates as links, so no pair enumeration is needed, and every candidate is
scored (no cap).

The model learns from time: links found before a cut (the ``train_share``
quantile of the discovery time) form the past graph; its candidates are
labelled by whether the reverse link was found after the cut. Features of a
candidate a -> b are the log degrees of both ends in the graph, how many
links b -> a exist, the share of a's out-links that are already reciprocated,
and whether a and b share a known category. The model (Spark ML logistic
regression) is then applied to the candidates of the whole graph.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import materialize
from linkrank.operators.spread import join_spread

FEATURES = ["log_out_a", "log_in_a", "log_out_b", "log_in_b", "log_back", "reciprocity_a",
            "same_category"]


@dataclass
class Predicted:
    scores: DataFrame   # (src, dst, score) for every absent reverse link
    report: DataFrame   # one row: held-out AUC and counts


def _candidates(pairs: DataFrame) -> DataFrame:
    """``(a, b, back)``: absent reverses (a, b) of links b -> a, ``back`` their count."""
    rev = pairs.select(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("back"))
    present = pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return rev.join(present, ["a", "b"], "left_anti")


def _features(pairs: DataFrame, cands: DataFrame, categories: DataFrame) -> DataFrame:
    out_deg = pairs.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("out_deg"))
    in_deg = pairs.groupBy(F.col("dst").alias("id")).agg(F.sum("n").alias("in_deg"))
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    recip = (pairs.join(back, ["src", "dst"], "left_semi").groupBy(F.col("src").alias("id"))
             .agg(F.count(F.lit(1)).alias("recip")))
    # Both ends of a candidate look up this table, and so does the choice of ends to spread.
    deg = materialize(out_deg.join(in_deg, "id", "full_outer").join(recip, "id", "left")
                      .join(categories, "id", "left").fillna(0, ["out_deg", "in_deg", "recip"]))
    named = lambda end: deg.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in deg.columns[1:]])
    # A candidate (a, b) reverses a link b -> a, so a is in as many as link to it and b in as many as it links to.
    uses = lambda end, n: deg.select(F.col("id").alias(end), F.col(n).alias("n"))
    with_a = join_spread(cands, named("a"), "a", uses("a", "in_deg"), "left")
    return (join_spread(with_a, named("b"), "b", uses("b", "out_deg"), "left")
            .select("a", "b",
                    F.log1p(F.coalesce("out_deg_a", F.lit(0))).alias("log_out_a"),
                    F.log1p(F.coalesce("in_deg_a", F.lit(0))).alias("log_in_a"),
                    F.log1p(F.coalesce("out_deg_b", F.lit(0))).alias("log_out_b"),
                    F.log1p(F.coalesce("in_deg_b", F.lit(0))).alias("log_in_b"),
                    F.log1p("back").alias("log_back"),
                    F.when(F.col("out_deg_a") > 0, F.col("recip_a") / F.col("out_deg_a"))
                     .otherwise(0.0).alias("reciprocity_a"),
                    (F.coalesce(F.col("category_a") == F.col("category_b"), F.lit(False)))
                    .cast("double").alias("same_category")))


def reverse_links(links: DataFrame, categories: DataFrame, train_share: float = 0.8,
                  holdout_folds: int = 5) -> Predicted:
    """Score absent reverse links. ``links``: (src, dst, found_at); ``categories``: (id, category)."""
    pairs_all = materialize(links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"),
                                                            F.min("found_at").alias("first_found")))
    cut = links.select(F.percentile_approx(F.unix_micros("found_at"), train_share, 10_000)).scalar()
    past = pairs_all.where(F.unix_micros("first_found") < cut).select("src", "dst", "n")
    later = pairs_all.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    train = (_features(past, _candidates(past), categories)
             .join(later.withColumn("label", F.lit(1.0)), ["a", "b"], "left")
             .fillna(0.0, ["label"])
             .withColumn("holdout", F.pmod(F.xxhash64("a", "b"), F.lit(holdout_folds)) == 0))
    train = materialize(train)  # read by the model, its evaluation and the report
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(maxIter=50, regParam=1e-3)]).fit(
        train.where(~F.col("holdout")))
    judged = model.transform(train.where("holdout"))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(judged)
    report = train.agg(F.lit(auc).alias("heldout_auc"),
                       F.count_if("holdout").alias("heldout"),
                       F.count_if(~F.col("holdout")).alias("trained"),
                       F.sum("label").cast("bigint").alias("appeared"))
    pairs_now = pairs_all.select("src", "dst", "n")
    now = model.transform(_features(pairs_now, _candidates(pairs_now), categories))
    scores = now.select(F.col("a").alias("src"), F.col("b").alias("dst"),
                        vector_to_array("probability")[1].alias("score"))
    return Predicted(scores, report)

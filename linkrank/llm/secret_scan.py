"""Secrets in texts: known formats, and strings that look random rather than named.

Two character Markov models give the probability of each character after the
one before: one for random strings, one for ordinary identifiers and words. A
long token whose likelihood is much higher as a random string is reported as
``random``; known formats (assignments to password-like names, access keys,
long hex strings) always are. Both models are trained on labelled tokens, by
default those that the corpus itself offers: values in known formats against
words of texts without any.

Defined cases: a null or empty text has no spans; without samples a model is
uniform; repeated rows give repeated results; an empty table gives an empty
result. Texts are searched whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.settle import settle
from linkrank.llm.spans import with_spans, without_overlaps

KINDS = ("assign", "access", "hex", "random")
NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = {"assign": NAMED, "access": r"AKIA[A-Z0-9]{16,}+", "hex": r"[0-9a-f]{24,}+"}
TOKEN = {"random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"}
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def spans_of_formats(docs: DataFrame) -> DataFrame:
    """``doc_id, base, tokens``: spans in known formats and all other long tokens."""
    rows = with_spans(with_spans(docs.select("doc_id", "text"), "text", FORMATS, "base"), "text", TOKEN, "tokens")
    rows = rows.withColumn("base", F.filter("base", lambda s: (s["kind"] != "assign") | (
        F.length(F.regexp_extract(s["value"], NAMED, 1)) >= 6)))
    return rows.select("doc_id", "base", without_overlaps(F.col("tokens"), F.col("base")).alias("tokens"))


def labelled_tokens(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``token, secret`` from the corpus: values in known formats, and all words of texts without any."""
    values = (found.select(F.explode("base").alias("span"))
              .select(F.when(F.col("span.kind") == "assign", F.regexp_extract("span.value", NAMED, 1))
                      .otherwise(F.col("span.value")).alias("token"), F.lit(True).alias("secret")))
    words = (docs.where(~F.regexp_like("text", F.lit("|".join(FORMATS.values()))))
             .select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9_]{6,}+"), F.lit(0))).alias("token"),
                     F.lit(False).alias("secret")))
    return values.unionAll(words)


def train(tokens: DataFrame) -> list[float]:
    """Log-likelihood ratios, random over ordinary, of each letter after each letter.

    Counted per pair of letters, so at most 67 * 67 pairs of sums reach the
    driver. The random model starts from a uniform one.
    """
    n = len(LETTERS)
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1),
                                 lambda i: F.substring(F.col("token"), i, F.lit(2))))
    counts = {(r["pair"], r["secret"]): r["n"] for r in
              tokens.where(F.length("token") > 1).select("secret", pair.alias("pair"))
              .where(F.regexp_like("pair", F.lit("^[A-Za-z0-9+/_=-]{2}$")))
              .groupBy("pair", "secret").agg(F.count("*").alias("n")).collect()}
    ratios = []
    # Letters that ordinary tokens rarely hold are unlikely after any letter.
    alone = {b: sum(counts.get((a + b, False), 0) for a in LETTERS) + 0.5 for b in LETTERS}
    total = sum(alone.values())
    for a in LETTERS:
        sums = {s: sum(counts.get((a + b, s), 0) for b in LETTERS) for s in (True, False)}
        # Samples of secrets weigh at most as much as the uniform start: other formats look different.
        scale = min(1.0, n / max(1, sums[True]))
        for b in LETTERS:
            random = (counts.get((a + b, True), 0) * scale + 1) / (sums[True] * scale + n)
            ordinary = (counts.get((a + b, False), 0) + 5 * alone[b] / total) / (sums[False] + 5)
            ratios.append(math.log(random / ordinary))
    return ratios


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """How much likelier a token is as a random string, as the log of the ratio."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    place = lambda i: F.instr(F.lit(LETTERS), F.substring(token, i, F.lit(1))) - 1
    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda done, i: done + F.coalesce(
        F.get(table, place(i) * len(LETTERS) + place(i + 1)), F.lit(0.0)))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = 20.0) -> DataFrame:
    """``doc_id, base, extra``: spans in known formats, and tokens that look random.

    ``samples`` (``token``, ``secret``) trains the models in place of the corpus.
    """
    found = settle(spans_of_formats(docs))
    ratios = train(samples if samples is not None else labelled_tokens(docs, found))
    return found.select("doc_id", "base", F.filter(
        "tokens", lambda s: log_ratio(s["value"], ratios) >= least_ratio).alias("extra"))

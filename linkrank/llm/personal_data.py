"""Personal data in texts, by labelers that vote and a classifier trained on their votes.

Strict formats (email, IP address, card number, phone number) are always
reported. Looser candidates (numbers that fail a checksum, national phone
numbers, spelled-out mail addresses) are judged: labelers for format, word
lists (gazetteers), nearby words and company in the text vote on every
candidate or abstain; expectation-maximisation estimates how far each labeler
can be trusted from how often they agree; the resulting probabilities train a
naive Bayes classifier on the candidate's own looks and the word before it,
which decides. Only counts per vote pattern and per feature value, both of
bounded number, reach the driver; there are no labelled data.

Defined cases: a null or empty text has no spans; repeated rows give repeated
results; an empty table gives an empty result. Texts are searched whole.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linkrank.llm.settle import settle
from linkrank.llm.spans import SPAN, let, with_spans, without_overlaps

KINDS = ("email", "ip", "card", "phone")

#: A match never starts inside a run that was already tried, so long runs cost no repeated scans.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?[(\[]at[)\]] ?[\w-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}+){1,8}+",
    "phone": r"(?<![\w+.(-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])",
}

#: Common top-level domains.
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "eu", "de", "fr", "es", "uk", "us", "it", "nl", "ch")
#: First digits of card issuers: Mastercard, American Express, Diners, Visa, Discover and Maestro.
ISSUERS = r"^(?:2[2-7]|3[04-9]|4|5[0-8]|6)"
#: Words that often come before personal data, and words before numbers of another sort.
CUES = r"(?i)(?:mail|contact|tel|phone|call|fax|mobil|cell|card|visa|account|host|server|address|ip)\W*(?:\w+\W+)?$"
OTHER = r"(?i)(?:version|release|order|invoice|isbn|issn|item|serial|ticket|figure|table|page|build)\W*(?:\w+\W+)?$"

#: Characters of a page; looking something up in a long text reads two pages, not all before it.
PAGE = 1_000

VOTES = ("format", "gazetteer", "cue", "other", "company")
CANDIDATE = "struct<kind:string,start:int,end:int,value:string,before:string,base:boolean>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    back = F.reverse(digits)
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.sequence(F.lit(1), F.length(back)), F.lit(0), lambda done, i: done + (
        lambda d: F.when(i % 2 == 0, double(d)).otherwise(d))(F.substring(back, i, F.lit(1)).cast("int")))
    return total % 10 == 0


def _holds(span: Column) -> Column:
    """Whether a strict match also has valid numbers."""
    digits = _digits(span["value"])
    octets = F.forall(F.split(span["value"], r"\."),
                      lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    return (F.when(span["kind"] == "ip", octets)
            .when(span["kind"] == "card", F.length(digits).between(12, 19) & F.when(
                F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15))
            .otherwise(True))


def _before(pages: Column, start: Column) -> Column:
    """Up to 30 characters before a place in a text that is cut into pages."""
    first = F.greatest(start - 30, F.lit(0))
    page = F.floor(first / PAGE).cast("int")
    around = F.concat(F.coalesce(F.get(pages, page), F.lit("")), F.coalesce(F.get(pages, page + 1), F.lit("")))
    return F.substring(around, first % PAGE + 1, start - first)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, found``: strict spans (``base``) and looser ones beside them, with the text before."""
    rows = with_spans(with_spans(docs.select("doc_id", "text"), "text", STRICT, "strict"), "text", LOOSE, "loose")
    rows = rows.withColumn("base", F.filter("strict", _holds)).withColumn("loose", F.concat(
        "loose", F.filter("strict", lambda s: (s["kind"] == "card") & ~_holds(s)
                          & F.length(_digits(s["value"])).between(12, 19))))
    described = lambda pages, base: lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        _before(pages, s["start"]).alias("before"), F.lit(base).alias("base"))
    pages = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    spans = F.struct("base", without_overlaps(F.col("loose"), F.col("base")).alias("loose"), pages.alias("pages"))
    found = let(spans, lambda s: F.concat(F.transform(s["base"], described(s["pages"], True)),
                                          F.transform(s["loose"], described(s["pages"], False))))
    return rows.select("doc_id", F.when(F.size("base") + F.size("loose") > 0, found)
                       .otherwise(F.array()).cast(f"array<{CANDIDATE}>").alias("found"))


def votes(span: Column, sure: Column) -> dict[str, Column]:
    """1 for personal, 0 for not, null to abstain, by labeler; ``sure`` holds the kinds of the text's strict spans."""
    value, kind = span["value"], span["kind"]
    return {
        "format": F.when(span["base"], 1).when(kind == "card", 0),
        "gazetteer": F.when(kind == "email", F.lower(F.regexp_extract(value, r"(\w+)$", 1)).isin(*DOMAINS).cast("int"))
        .when(kind == "card", F.regexp_like(_digits(value), F.lit(ISSUERS)).cast("int")),
        "cue": F.when(F.regexp_like(span["before"], F.lit(CUES)), 1),
        "other": F.when(F.regexp_like(span["before"], F.lit(OTHER)), 0),
        "company": F.when(F.exists(sure, lambda other: other != kind), 1),
    }


def estimate_reliabilities(patterns: list[Row], rounds: int = 50) -> dict[tuple, float]:
    """The probability of personal data for each (kind, votes...), by expectation-maximisation.

    A labeler has a chance to vote 1 on personal data and another on the rest,
    and votes are independent given the truth. Abstentions say nothing.
    """
    cases = [(p["kind"], tuple(p[v] for v in VOTES), p["n"]) for p in patterns]
    right = {v: (0.8, 0.2) for v in VOTES}
    prior: dict[str, float] = defaultdict(lambda: 0.5)
    chance: dict[tuple, float] = {}
    for _ in range(rounds):
        for kind, cast, _n in cases:
            odds = math.log(prior[kind] / (1 - prior[kind]))
            for v, vote in zip(VOTES, cast):
                if vote is not None:
                    yes, no = right[v]
                    odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            chance[(kind, *cast)] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        for i, v in enumerate(VOTES):
            # Two imagined votes each way keep rare labelers near their starting reliability.
            sums = [[1.6, 2.0], [0.4, 2.0]]
            for kind, cast, n in cases:
                if cast[i] is not None:
                    p = chance[(kind, *cast)]
                    for side, share in zip(sums, (p, 1 - p)):
                        side[0] += n * share * cast[i]
                        side[1] += n * share
            right[v] = tuple(min(0.99, max(0.01, a / b)) for a, b in sums)
        for k in {c[0] for c in cases}:
            mine = [(chance[(kind, *cast)], n) for kind, cast, n in cases if kind == k]
            prior[k] = (1 + sum(p * n for p, n in mine)) / (2 + sum(n for _, n in mine))
    return chance


def features(span: Column) -> Column:
    """What the classifier sees: the kind with length, separators, digits and the word before."""
    size = lambda c: F.least(F.length(c), F.lit(24)).cast("string")
    word = F.lower(F.regexp_extract(span["before"], r"(\w+)\W*$", 1))
    return F.array(F.concat(F.lit("kind "), span["kind"]),
                   *[F.concat(span["kind"], F.lit(f" {name} "), value) for name, value in {
                       "length": size(span["value"]), "digits": size(_digits(span["value"])),
                       "marks": F.substring(F.array_join(F.array_sort(F.array_distinct(F.split(
                           F.regexp_replace(span["value"], r"\w", ""), ""))), ""), 1, 4),
                       "before": F.pmod(F.xxhash64(word), F.lit(64)).cast("string")}.items()])


def _table(values: dict[str, float]) -> Column:
    """A lookup table of a few hundred entries as one constant."""
    return F.from_json(F.lit("{" + ",".join(f'"{k}":{v:.6f}' for k, v in sorted(values.items())) + "}"),
                       "map<string,double>")


def find_personal_data(docs: DataFrame, least_probability: float = 0.95) -> DataFrame:
    """``doc_id, base, extra``: strict spans, and further spans that the classifier accepts."""
    sure = F.array_distinct(F.transform(F.filter("found", lambda s: s["base"]), lambda s: s["kind"]))
    found = settle(candidates(docs).withColumn("sure", sure))
    each = (found.select("sure", F.explode("found").alias("span"))
            .select("span", *[v.alias(n) for n, v in votes(F.col("span"), F.col("sure")).items()]))
    kind = F.col("span")["kind"].alias("kind")
    chance = estimate_reliabilities(each.groupBy(kind, *VOTES).agg(F.count("*").alias("n")).collect())
    name = lambda *parts: F.concat_ws(" ", *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts])
    learned = _table({" ".join("-" if x is None else str(x) for x in k): p for k, p in chance.items()})
    # At most 4 kinds with 24 lengths, 24 digit counts, 64 words and a few hundred sets of marks.
    counts = (each.withColumn("p", learned[name(F.col("span")["kind"], *map(F.col, VOTES))])
              .select("p", F.explode(features(F.col("span"))).alias("feature"))
              .groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    of_kind = {c["feature"][5:]: c for c in counts if c["feature"].startswith("kind ")}
    weights = {}
    for c in counts:
        total = of_kind.get(c["feature"].split(" ")[0])
        ratio = (c["yes"] + 1) / (c["no"] + 1)
        weights[c["feature"].replace("\\", "\\\\").replace('"', '\\"')] = math.log(
            ratio if total is None else ratio * (total["no"] + 2) / (total["yes"] + 2))
    known = _table(weights)
    score = lambda s: F.aggregate(features(s), F.lit(0.0), lambda done, f: done + F.coalesce(known[f], F.lit(0.0)))
    wanted = math.log(least_probability / (1 - least_probability))
    spans = lambda c: F.transform(c, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))
    ).cast(f"array<{SPAN}>")
    return found.select("doc_id", spans(F.filter("found", lambda s: s["base"])).alias("base"),
                        spans(F.filter("found", lambda s: ~s["base"] & (score(s) >= wanted))).alias("extra"))

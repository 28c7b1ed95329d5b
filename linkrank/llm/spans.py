"""Finding pattern matches with their places in a text, by built-in functions only.

Offsets count code points from 0, ends are exclusive, and matches of one
pattern are leftmost and do not overlap. Patterns are Java's; write repeated
groups possessively (``++``), which keeps very long matches off the stack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:string,value:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _block(items: Column) -> Column:
    """How many items to take together, so that blocks and items in a block grow alike."""
    return F.ceil(F.sqrt(F.greatest(F.size(items), F.lit(1)))).cast("int")


def _sum(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda done, size: done + size)


def _starts(sizes: Column) -> Column:
    """For each of the sizes, the sum of those before it.

    Sums of blocks are kept, so that a text with very many matches isn't summed anew for each.
    """
    def within(block: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.size(sizes), block), lambda i: _sum(F.slice(sizes, i + 1, block)))
        return let(let(sums, lambda s: F.transform(s, lambda _, i: _sum(F.slice(s, 1, i)))), lambda before: F.transform(
            sizes, lambda _, i: before[F.floor(i / block).cast("int")] + _sum(
                F.slice(sizes, (i - i % block + 1).cast("int"), i % block))))
    return let(_block(sizes), within)


def _located(kind: str, matches: Column, gaps: Column) -> Column:
    """Spans of matches that alternate with the gaps between them."""
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("value")))
    return let(steps, lambda found: let(F.transform(found, lambda s: s["gap"] + s["size"]), lambda sizes: F.zip_with(
        found, _starts(sizes), lambda s, at: F.struct(
            (at + s["gap"]).alias("start"), (at + s["gap"] + s["size"]).alias("end"),
            F.lit(kind).alias("kind"), s["value"].alias("value")))))


def with_spans(df: DataFrame, text: str, patterns: dict[str, str], name: str) -> DataFrame:
    """Add ``name``: the spans of all patterns of ``text``, one kind after the other."""
    matches = {kind: f"__{name}_{kind}" for kind in patterns}
    df = df.withColumns({matches[k]: F.coalesce(F.regexp_extract_all(text, F.lit(p), F.lit(0)), F.array())
                         for k, p in patterns.items()})
    found = [F.when(F.size(matches[k]) > 0, _located(k, F.col(matches[k]), F.split(text, p)))
             .otherwise(F.array().cast(f"array<{SPAN}>")) for k, p in patterns.items()]
    return df.withColumn(name, F.concat(*found)).drop(*matches.values())


def in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans by start, then by kind in the given order, as ``kind:start:end`` joined by commas."""
    listed = F.array(*[F.lit(k) for k in kinds])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(listed, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_overlaps(extra: Column, base: Column) -> Column:
    """The extra spans that touch no base span. Base spans are looked up in blocks of neighbours."""
    def blocks(spans: Column) -> Column:
        return let(_block(spans), lambda size: F.transform(F.sequence(F.lit(0), F.size(spans), size), lambda i: let(
            F.slice(spans, i + 1, size), lambda some: F.struct(
                F.array_min(F.transform(some, lambda b: b["start"])).alias("start"),
                F.array_max(F.transform(some, lambda b: b["end"])).alias("end"), some.alias("spans")))))

    touch = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    places = F.array_sort(F.transform(base, lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"))))
    return let(F.struct(extra.alias("extra"), let(places, blocks).alias("blocks")), lambda both: F.filter(
        both["extra"], lambda e: ~F.exists(both["blocks"], lambda b: F.coalesce(
            touch(e, b) & F.exists(b["spans"], lambda s: touch(e, s)), F.lit(False)))))


def digest(base: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 in hex of the ordered span list."""
    return F.sha2(in_order(base, kinds), 256)

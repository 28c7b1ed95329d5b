"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

A section ends after blank lines, a paragraph after a line, a sentence (at
least ``SHORTEST`` characters) after a full stop, question or exclamation mark.
A sentence without an end in its first ``LONG`` characters is cut within
``LONGEST``, where possible at a place chosen by the characters before it, so a
long text has many sentences in any script and an edit changes those near it.
No character is left out: sentences are hashed with SHA-256, and each node
hashes the hashes below it, so roots are equal exactly when texts are. Where
two roots differ, only sections and paragraphs whose hashes differ need a look.

A fingerprint is the root in hex followed by the tree in reading order, one
mark and 8 hex digits per node: ``/`` section, ``;`` paragraph, ``,`` sentence.
A null text is an empty text; the empty text has a root and no sentences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 32
LONG, LONGEST = 128, 192
_CUT = f".{{{LONG // 2},{LONGEST}}}"
SENTENCE = "|".join([
    rf"(?s).{{{SHORTEST},{LONG - 1}}}?[.!?](?=\s)",
    # After a sentence, after a long word or one that ends in certain letters, or after a mark of scripts without spaces.
    rf"{_CUT}?(?:(?<=[.!?])(?=\s)|(?<=\S{{7}}\s|[dlry01][\s\p{{P}}\p{{S}}])|(?<=[\p{{P}}&&[^\x00-\x7F]]))",
    rf"{_CUT}(?<=\s)",
    rf"{_CUT}?(?<=[\p{{P}}\p{{S}}])",
    rf"{_CUT}?(?<=[dlry01])",
    rf".{{{LONGEST}}}",
    r".+"])
SECTION_END = r"(?<=\n\n)(?!\n)"
PARAGRAPH_END = r"(?<=\n)(?!\n)"


def _hash(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def with_tree(df: DataFrame, text: str, tree: str) -> DataFrame:
    """Add ``tree``: the root and the sections with their paragraphs and sentence hashes."""
    leaves = F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), SECTION_END),
        lambda section: F.transform(
            F.split(section, PARAGRAPH_END),
            lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(SENTENCE), F.lit(0)),
                                          lambda sentence: F.sha2(sentence, 256))))
    paragraphs = F.transform(F.col(tree), lambda section: F.transform(
        section, lambda sentences: F.struct(_hash(sentences).alias("hash"), sentences.alias("sentences"))))
    sections = F.transform(F.col(tree), lambda section: F.struct(
        _hash(section["hash"]).alias("hash"), section.alias("paragraphs")))
    root = F.struct(_hash(F.col(tree)["hash"]).alias("root"), F.col(tree).alias("sections"))
    return (df.withColumn(tree, leaves).withColumn(tree, paragraphs)
            .withColumn(tree, sections).withColumn(tree, root))


def fingerprint(tree: str) -> Column:
    """The tree as one string."""
    short = lambda mark, value: F.concat(F.lit(mark), F.substring(value, 1, 8))
    return F.concat(F.col(tree)["root"], F.array_join(F.transform(
        F.col(tree)["sections"], lambda s: F.concat(short("/", s["hash"]), F.array_join(F.transform(
            s["paragraphs"], lambda p: F.concat(short(";", p["hash"]), F.array_join(F.transform(
                p["sentences"], lambda x: short(",", x)), ""))), ""))), ""))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``."""
    return with_tree(df, text, name).withColumn(name, fingerprint(name))


def likeness(a: Column, b: Column) -> Column:
    """The share of sentences that two fingerprints have in common, from 0 to 1.

    Equal roots give 1; otherwise twice the common distinct sentences over the
    distinct sentences of both.
    """
    sentences = lambda x: F.array_distinct(F.regexp_extract_all(x, F.lit(",([0-9a-f]{8})"), F.lit(1)))
    one, two = sentences(a), sentences(b)
    both = F.size(one) + F.size(two)
    return (F.when(F.substring(a, 1, 64) == F.substring(b, 1, 64), 1.0)
            .otherwise(F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(one, two)), both), F.lit(0.0))))


def changed_paragraphs(old: str, new: str) -> Column:
    """Where the new text was edited: ``section, paragraph`` numbers from 0, by tree columns.

    Sections whose hash the old tree has are skipped whole; in the others, the
    paragraphs that the old text lacks are listed.
    """
    known = F.col(old)["sections"]["hash"]
    paragraphs = F.flatten(F.col(old)["sections"]["paragraphs"])["hash"]
    numbered = F.transform(F.col(new)["sections"], lambda s, i: F.struct(i.alias("section"), s.alias("node")))
    changed = F.filter(numbered, lambda x: ~F.array_contains(known, x["node"]["hash"]))
    return F.flatten(F.transform(changed, lambda x: F.filter(F.transform(
        x["node"]["paragraphs"], lambda p, i: F.when(~F.array_contains(paragraphs, p["hash"]), F.struct(
            x["section"].alias("section"), i.alias("paragraph")))), lambda y: y.isNotNull())))

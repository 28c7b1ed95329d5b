"""Column expressions for the two line formats the jobs read and write.

Triple lines (``<s> <p> <o> .``) are split on runs of white space, not parsed
as RDF: piece 1 is the source and piece 3 the target, verbatim. Rank-triple
lines (``<<entity>> <hasRank> "0.29" .``) are stripped and matched from their
start. Every expression here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters a line is split and stripped on: every code point
# that Python's str.isspace() accepts, as inclusive ranges. This includes the
# no-break, thin and ideographic spaces and the separators U+001C to U+001F.
WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)


def _char_class(ranges) -> str:
    # \x{h..h} is understood by both Java regular expressions and RE2.
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


# The same set as a list of ranges, for engines without Unicode properties
# (the DuckDB checks use it).
WS_CLASS_RANGES = _char_class(WHITESPACE_RANGES)

# In Java patterns the set is Unicode White_Space plus U+001C to U+001F; the
# property test is several times faster than a list of ranges.
_UNICODE = "(?U)"
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
NON_WS_CLASS = r"[^\s\x{1C}-\x{1F}]"
WS_RUN = _UNICODE + WS_CLASS + "+"
STRIP_PATTERN = f"{_UNICODE}^{WS_CLASS}+|{WS_CLASS}+$"
# A line splits into three or more pieces exactly when it has two separate
# runs of white space, i.e. white space, visible text, white space.
THREE_PIECES_PATTERN = f"{_UNICODE}{WS_CLASS}{NON_WS_CLASS}+{WS_CLASS}"

# A rank-triple line after stripping: '<<' entity '>> <hasRank> "' number '" .'
# followed by anything. Group 1 is the entity, group 2 the number.
RANK_LINE_PATTERN = r'^<<([^>]+)>> <hasRank> "([0-9.]+)" \.'
# The numbers of that pattern that read as a decimal: digits with at most one
# dot and at least one digit.
DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# The predicate of page-link statements in the dumps.
PAGE_LINK_PREDICATE = "<http://kb.example.net/ontology/pageLink>"
REDIRECT_PREDICATE = "<http://kb.example.net/ontology/redirectsTo>"


# Only pieces 1 to 3, and whether a line has fewer than three, matter; with
# at most four pieces the split stops before a long literal tail.
MAX_PIECES = 4


def split_pieces(value: Column, limit: int = MAX_PIECES) -> Column:
    """Split a line on runs of white space, keeping empty first and last pieces.

    At most ``limit`` pieces are made (the last holds the rest of the line), so
    the piece count is exact below ``limit``. ``limit=-1`` splits fully.
    """
    return F.split(value, WS_RUN, limit)


def has_three_pieces(value: Column) -> Column:
    """Whether the line splits into at least three pieces (one regex search, no split)."""
    return F.regexp_like(value, F.lit(THREE_PIECES_PATTERN))


def piece(parts: Column, position: int) -> Column:
    """Piece ``position`` (1-based) of a split line, or null when it is missing."""
    return F.get(parts, position - 1)


def strip_ws(value: Column) -> Column:
    """Remove leading and trailing white space (the Python ``str.strip`` set)."""
    return F.regexp_replace(value, STRIP_PATTERN, "")


def is_blank(value: Column) -> Column:
    return F.regexp_like(value, F.lit(f"{_UNICODE}^{WS_CLASS}*$"))


def starts_with_ws(value: Column) -> Column:
    return F.regexp_like(value, F.lit(f"{_UNICODE}^{WS_CLASS}"))


def rank_line_entity(stripped: Column) -> Column:
    return F.regexp_extract(stripped, RANK_LINE_PATTERN, 1)


def rank_line_number(stripped: Column) -> Column:
    return F.regexp_extract(stripped, RANK_LINE_PATTERN, 2)


def rank_line_matches(stripped: Column) -> Column:
    return F.regexp_like(stripped, F.lit(RANK_LINE_PATTERN))


def is_decimal(number: Column) -> Column:
    return F.regexp_like(number, F.lit(DECIMAL_PATTERN))


def inner_iri(vertex: Column) -> Column:
    """The text between a leading '<' and a trailing '>', or null for other pieces."""
    n = F.length(vertex)
    return F.when(vertex.startswith("<") & vertex.endswith(">") & (n >= 2),
                  vertex.substr(F.lit(2), n - 2))


def python_str_literal(text: Column) -> Column:
    """Render a string as a single-quoted Python literal, escaping ``\\`` and ``'``."""
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), "'", r"\\'")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def rank_tuple_line(vertex: Column, rank: Column) -> Column:
    """``('id', rank)``: a line that evaluates to the pair as a Python literal."""
    return F.concat(F.lit("("), python_str_literal(vertex), F.lit(", "),
                    rank.cast("string"), F.lit(")"))


def plain_decimal(rank: Column, places: int = 17) -> Column:
    """A non-negative number in plain digits with a fixed number of decimals."""
    return F.format_string(f"%.{places}f", rank)


def rank_triple_line(entity: Column, rank: Column) -> Column:
    """``<<entity>> <hasRank> "0.12345678901234567" .``"""
    return F.concat(F.lit("<<"), entity, F.lit('>> <hasRank> "'), plain_decimal(rank), F.lit('" .'))

"""Triple-dump lines: loading, de-duplication and edge extraction.

A dump arrives either as text files (one row per line, as ``spark.read.text``
gives them) or as a table of lines with a ``line_id`` (redelivered rows are
exact copies under the same ``line_id`` and count once). Every line is split
on runs of white space; piece 1 is the source and piece 3 the target. A line
with fewer than three pieces is malformed: the default is to fail the job and
name the line, ``on_malformed="drop"`` skips it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import text

LINE_TABLE = "triple_lines"
FAIL, DROP = "fail", "drop"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``name`` under folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """A dump read as text: one row ``(value)`` per line of the files at ``path``."""
    return spark.read.text(path)


def read_line_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LINE_TABLE)


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in (FAIL, DROP):
        raise ValueError(f"on_malformed must be '{FAIL}' or '{DROP}', not {on_malformed!r}")


def with_pieces(lines: DataFrame) -> DataFrame:
    """Add ``parts`` (the split line) and ``pieces`` (its length, exact below four)."""
    parts = text.split_pieces(F.col("value"))
    return lines.withColumn("parts", parts).withColumn("pieces", F.size("parts"))


def _malformed_error(lines: DataFrame) -> Column:
    if "line_id" in lines.columns:
        label = F.concat(F.lit("malformed triple line (fewer than three pieces): line_id "),
                         F.col("line_id").cast("string"))
    else:
        label = F.concat(F.lit("malformed triple line (fewer than three pieces): "),
                         F.to_json(F.struct(F.col("value"))))
    return F.raise_error(label)


def parse_lines(lines: DataFrame, on_malformed: str = FAIL) -> DataFrame:
    """Lines with three or more pieces, with ``parts`` (pieces 1 to 3 and the rest).

    Malformed lines are dropped or fail the job. The test for three pieces is
    a single regex search, so the split itself runs once per kept line.
    """
    _check_mode(on_malformed)
    ok = text.has_three_pieces(F.col("value"))
    if on_malformed == DROP:
        kept = lines.where(ok)
    else:
        kept = lines.where(F.when(ok, F.lit(True)).otherwise(_malformed_error(lines)))
    return kept.withColumn("parts", text.split_pieces(F.col("value")))


def _piece(position: int) -> Column:
    # Never null on a line with three pieces; saying so keeps the optimizer
    # from adding null checks that would re-split the line.
    return F.coalesce(text.piece(F.col("parts"), position), F.lit(""))


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id`` (rows sharing a ``line_id`` are copies).

    Call it after projecting only the needed columns: the shuffle then moves
    the narrow rows, and partial aggregation drops copies on the map side.
    Text input has no ``line_id``; every text line is its own line.
    """
    if "line_id" not in df.columns:
        return df
    # Copies agree in every column, so a distinct over the projected columns
    # keeps exactly one row per line_id, and runs as a hash aggregation.
    return df.distinct()


def extract_edges(lines: DataFrame, on_malformed: str = FAIL,
                  keep: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """``(line_id, src, dst, *keep)``: one edge per distinct line with three pieces.

    ``keep`` names extra line columns to carry along (``dump_id``, ``loaded_at``...).
    ``dedupe=False`` keeps redelivered copies; that is enough wherever only the
    set of ids matters (mapping keys back to ids) and saves a shuffle.
    """
    parsed = parse_lines(lines, on_malformed)
    cols = [c for c in ("line_id",) if c in lines.columns]
    out = parsed.select(*cols, _piece(1).alias("src"), _piece(3).alias("dst"), *keep)
    return dedupe_lines(out) if dedupe else out


def extract_statements(lines: DataFrame, on_malformed: str = FAIL,
                       keep: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """Like :func:`extract_edges` but with the predicate piece as ``predicate``."""
    parsed = parse_lines(lines, on_malformed)
    cols = [c for c in ("line_id",) if c in lines.columns]
    out = parsed.select(*cols, _piece(1).alias("src"), _piece(2).alias("predicate"),
                        _piece(3).alias("dst"), *keep)
    return dedupe_lines(out) if dedupe else out


def malformed_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, dump_id, line_no, value, pieces)`` for lines with under three pieces."""
    short = lines.where(~text.has_three_pieces(F.col("value")))
    out = with_pieces(short).select("line_id", "dump_id", "line_no", "value",
                                    F.col("pieces").cast("int"))
    return dedupe_lines(out)


def line_class(value: Column, parts: Column, pieces: Column) -> Column:
    """The first shape class that applies to a line.

    ``blank`` (only white space), ``comment`` (first visible character '#'),
    ``short`` (under three pieces), ``leading_space``, ``literal`` (the object
    starts with a double quote), else ``edge``.
    """
    stripped = text.strip_ws(value)
    return (F.when(text.is_blank(value), "blank")
            .when(stripped.startswith("#"), "comment")
            .when(pieces < 3, "short")
            .when(text.starts_with_ws(value), "leading_space")
            .when(text.piece(parts, 3).startswith('"'), "literal")
            .otherwise("edge"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, dump_id, class)`` for each distinct line."""
    split = with_pieces(lines)
    out = split.select("line_id", "dump_id",
                       line_class(F.col("value"), F.col("parts"), F.col("pieces")).alias("class"))
    return dedupe_lines(out)


def render_triple_lines(edges: DataFrame, src: str, dst: str, prefix: str,
                        predicate: str) -> DataFrame:
    """Render integer links as triple lines ``<prefix+src> <predicate> <prefix+dst> .``"""
    return edges.select(F.concat(F.lit("<" + prefix), F.col(src).cast("string"), F.lit("> <"),
                                 F.lit(predicate), F.lit("> <" + prefix),
                                 F.col(dst).cast("string"), F.lit("> .")).alias("value"))

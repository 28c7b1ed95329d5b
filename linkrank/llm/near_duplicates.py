"""Near-duplicate documents: groups linked by five-word shingles in common.

1. Documents with equal shingle sets form one class, so exact copies cost one row.
2. Each class gets a SetSketch; bands of registers put like classes in a bucket.
3. In a bucket, the joint likelihood estimate tells which classes may be linked.
   With 32 bands of 6 registers a link at the threshold is missed with a chance
   of 3 in 10 million, and the estimate's margin is five standard errors.
4. Classes that such candidates connect form a block. Full shingle sets are
   compared within blocks, and only confirmed links count.

A bucket or block of any size is worked off whole: large buckets pass on all
their members without estimates, large blocks are cut into pieces of bounded
size of which every two meet in a task.

Defined cases: a null or blank text has an empty set and no links, as its own
component; repeated rows are copies of each other; an empty table gives an
empty result. A class is named by its least ``doc_id``. If it has none, or
another class has that name, it is named by a key of at least 2**62 made from
its shingle set, so texts without an id are linked like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.settle import once_each, settle
from linkrank.llm.setsketch import SetSketch, similarity
from linkrank.llm.shingles import WIDTH, shingle_set

BANDS, ROWS = 32, 6
LARGE_BUCKET = 1_000
#: Shingles whose sets and texts one task holds at a time.
BLOCK_SHINGLES = 3_000_000
LINKS = "a long, b long"


def _sketched(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    sketcher = SetSketch(BANDS * ROWS)
    for batch in batches:
        sizes, keys, registers = [], [], []
        for text in batch.column("text"):
            members = shingle_set(text.as_py(), width)
            sizes.append(len(members))
            keys.append(members.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(members).tobytes()
                        if len(members) else None)
            registers.append(sketcher.sketch(members).tobytes() if len(members) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.binary()), pa.array(registers, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_key", "registers"])


def _pairs(buckets: np.ndarray, members: np.ndarray) -> np.ndarray:
    """The distinct pairs (smaller number first) of members that share a bucket."""
    order = np.argsort(buckets, kind="stable")
    buckets, members = buckets[order], members[order]
    cuts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1], [True])))
    found = []
    for size in np.unique(np.diff(cuts)):  # all buckets of one size at once
        held = members[cuts[:-1][np.diff(cuts) == size, None] + np.arange(size)]
        one, two = np.triu_indices(size, 1)
        for at in range(0, len(held), max(1, 1_000_000 // (size * size))):
            some = held[at:at + max(1, 1_000_000 // (size * size))]
            found.append(np.unique(np.stack([np.minimum(some[:, one], some[:, two]).ravel(),
                                             np.maximum(some[:, one], some[:, two]).ravel()]), axis=1))
    return np.unique(np.concatenate(found, axis=1), axis=1)


def _likely_links(rows: pd.DataFrame, percent: int, least: float) -> pd.DataFrame:
    """For whole buckets of sketches: a forest over the classes that the estimate connects."""
    ids, first, number = np.unique(rows["class_id"].to_numpy(), return_index=True, return_inverse=True)
    registers = np.frombuffer(b"".join(rows["registers"].iloc[first]), np.uint8).reshape(len(ids), -1)
    sizes = rows["n_shingles"].to_numpy(dtype=np.float64)[first]
    a, b = _pairs(rows["bucket"].to_numpy(), number)
    alike = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    a, b = a[alike], b[alike]
    root = np.arange(len(ids))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for at in range(0, len(a), 10_000):
        x, y = a[at:at + 10_000], b[at:at + 10_000]
        greater, less = (registers[x] > registers[y]).sum(1), (registers[x] < registers[y]).sum(1)
        near = similarity(greater, less, registers.shape[1] - greater - less, sizes[x], sizes[y]) >= least
        for i, j in zip(x[near].tolist(), y[near].tolist()):
            i, j = top(i), top(j)
            root[max(i, j)] = min(i, j)
    tops = np.array([top(i) for i in range(len(ids))], dtype=np.int64)
    linked = tops != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[tops[linked]]})


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Stars over the components of all pairs with ``100 * common >= percent * union``.

    Works through an index from shingles to the documents not yet reached; once
    half of those are reached the index is built anew, so dense groups shrink fast.
    """
    order = np.argsort(ids)
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    open_ = np.ones(len(ids), dtype=bool)
    links, indexed = [], -1

    def build() -> tuple[np.ndarray, np.ndarray, int]:
        left = np.flatnonzero(open_)
        members = np.concatenate([sets[i] for i in left]) if len(left) else np.empty(0, np.uint64)
        by = np.argsort(members, kind="stable")
        return members[by], np.repeat(left, sizes[left])[by], len(left)

    for first in range(len(ids)):
        if not open_[first]:
            continue
        open_[first] = False
        edge = [first]
        while edge:
            here = edge.pop()
            left = int(open_.sum())
            if not left:
                break
            if indexed < 0 or 2 * left < indexed:
                members, owners, indexed = build()
            begin = np.searchsorted(members, sets[here], "left")
            count = np.searchsorted(members, sets[here], "right") - begin
            at = np.repeat(begin - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
            common = np.bincount(owners[at], minlength=len(ids))
            reached = np.flatnonzero((100 * common >= percent * (sizes + sizes[here] - common)) & open_)
            open_[reached] = False
            edge.extend(reached.tolist())
            links.extend((int(ids[i]), int(ids[first])) for i in reached)
    return links


def _confirmed(rows: pd.DataFrame, percent: int, width: int) -> pd.DataFrame:
    links = confirmed_links(rows["class_id"].to_numpy(), [shingle_set(t, width) for t in rows["text"]], percent)
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = WIDTH,
                    large_bucket: int = LARGE_BUCKET, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key`` for every document.

    ``component_id`` is the least class name that links reach. Of that class the
    least ``doc_id`` is kept, with one text; if this very row is repeated, all its
    copies say so, and ``once_each`` leaves one of them.
    """
    rows = settle(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        lambda batches: _sketched(batches, width),
        "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"))
    found = settle(rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"),
        F.min("n_shingles").alias("n_shingles"), F.min("registers").alias("registers"))
        .select("set_key", "first.doc_id", "first.text_key", "n_shingles", "registers"))
    claimed = settle(found.where("doc_id is not null").groupBy(F.col("doc_id").alias("name"))
                     .agg(F.min("set_key").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n"))
    named = F.col("doc_id").isNotNull() & (F.col("owner").isNull() | (F.col("owner") == F.col("set_key")))
    classes = settle(found.join(claimed, F.col("doc_id") == F.col("name"), "left").withColumn(
        "class_id", F.when(named, F.col("doc_id")).otherwise(
            F.shiftrightunsigned(F.xxhash64("set_key"), 2) + F.lit(2**62))).drop("name", "owner"))

    band = lambda i: F.concat(F.chr(i + 64).cast("binary"), F.substring("registers", i * ROWS + 1, F.lit(ROWS)))
    banded = classes.select("class_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(band(i)))).alias("bucket"))
    shared = settle(banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min("class_id").alias("least"))
                    .where("size > 1"))
    members = settle(banded.join(shared, "bucket"))
    # Buckets with the same least member hold much the same pairs, so they meet in one frame.
    error = (percent / 100 * (1 - percent / 100) / (BANDS * ROWS)) ** 0.5
    frames = 1 + members.count() // 20_000
    likely = (members.where(F.col("size") <= large_bucket).join(classes.select("class_id", "n_shingles", "registers"), "class_id")
              .groupBy(F.pmod(F.xxhash64("least"), F.lit(frames)).alias("frame"))
              .applyInPandas(lambda rows: _likely_links(rows, percent, percent / 100 - 5 * error), LINKS))
    blocks = components(likely.unionAll(members.where(F.col("size") > large_bucket)
                                        .select(F.col("class_id").alias("a"), F.col("least").alias("b"))))
    blocks = settle(blocks.select(F.col("a").alias("class_id"), F.col("b").alias("block"))
                    .unionAll(blocks.select(F.col("b").alias("class_id"), F.col("b").alias("block")).distinct())
                    .join(classes.select("class_id", "n_shingles", "doc_id", "text_key"), "class_id"))

    sizes = settle(blocks.groupBy("block").agg(F.sum("n_shingles").alias("total"))
                   .withColumn("pieces", F.ceil(F.col("total") / block_shingles).cast("int")))
    frames = 1 + (sizes.agg(F.sum("total")).first()[0] or 0) * 2 // block_shingles
    piece = F.pmod(F.xxhash64("class_id"), F.col("pieces")).cast("int")
    tasks = (blocks.join(sizes.drop("total"), "block").withColumn("piece", piece)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .select("class_id", "doc_id", "text_key", F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("block"), F.lit(frames)))
                     .otherwise(-1 - F.col("block")).alias("frame"),
                     F.least("piece", "other").alias("one"), F.greatest("piece", "other").alias("two")))
    texts = once_each(docs.select("doc_id", "text"), rows).withColumnRenamed("doc_id", "id")
    confirmed = (tasks.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.xxhash64("text")))
                 .select("class_id", "text", "frame", "one", "two").groupBy("frame", "one", "two")
                 .applyInPandas(lambda rows: _confirmed(rows, percent, width), LINKS))
    linked = components(confirmed)

    final = settle(classes.select("set_key", "class_id", "doc_id", "text_key").join(
        linked.select(F.col("a").alias("class_id"), F.col("b").alias("least")), "class_id", "left")
        .select(F.col("set_key").alias("key"), F.coalesce("least", "class_id").alias("component"),
                F.when(F.col("least").isNull(), F.struct("doc_id", "text_key")).alias("first")))
    return (rows.join(final, F.col("set_key") == F.col("key"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    (F.col("key").isNull() | F.struct("doc_id", "text_key").eqNullSafe(F.col("first"))).alias("kept"),
                    "text_key"))

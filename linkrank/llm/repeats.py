"""Stretches of text that repeat themselves: found, and reduced to one period.

A run is a stretch of words in which every word equals the one ``period`` words
before it. It is as long as it can be, holds its smallest period at least twice
and has at least ``least`` words.

The words are read once, in order. Every earlier occurrence of the words at hand
lies on a diagonal, the distance back to it. A diagonal is opened where two
places begin to agree for at least that distance, grows while they go on agreeing, and gives a run as soon
as they stop. Agreement is looked up in groups of half of ``least`` words, which
every run contains, so ordinary prose opens next to no diagonals. Distances that
are multiples of a period already at work can give no run of their own and are
not opened; a word repeated a thousand times keeps one diagonal, not a thousand.

Defined cases: a null text has no words; runs may overlap and each is listed;
repeated rows give repeated results; an empty table gives an empty result. Texts
of any length are read whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE, PRIME = 1_000_003, 2**61 - 1
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period. ``least`` is even."""
    size = least // 2
    groups = list(zip(*(words[k:] for k in range(size))))
    numbers = {group: n for n, group in enumerate(dict.fromkeys(groups))}
    if len(numbers) == len(groups):
        return []
    at = [numbers[group] for group in groups]
    sums, powers = [0], [1]
    for word in words:
        sums.append((sums[-1] * BASE + hash(word)) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
    periods: dict[tuple[int, int], int] = {}

    def close(lag: int, end: int) -> None:
        first = opened.pop(lag)
        agree = end - first + size - 1
        if agree >= lag and agree + lag >= least:
            key = (first - lag, agree + lag)
            periods[key] = min(lag, periods.get(key, lag))

    opened: dict[int, int] = {}  # of each diagonal at work: where agreement began
    # Of each group, its places by the group before them: only where those differ does agreement begin.
    places: dict[int, dict[int, list[int]]] = {}
    before = -1
    for i, group in enumerate(at):
        for lag in [lag for lag in opened if at[i - lag] != group]:
            close(lag, i)
        known = places.setdefault(group, {})
        for left, starts in known.items():
            if left == before:
                continue
            for start in starts[bisect_left(starts, 2 * i - len(words)):]:
                lag = i - start
                # Sums that differ prove that agreement ends too early; equal ones are checked word by word.
                if (sums[i + lag] - sums[i] - (sums[i] - sums[start]) * powers[lag]) % PRIME:
                    continue
                if not any(lag % shorter == 0 and start >= first - shorter for shorter, first in opened.items()):
                    opened[lag] = i
        known.setdefault(before, []).append(i)
        before = group
    for lag in list(opened):
        close(lag, len(groups))
    return sorted(((start, length, period) for (start, length), period in periods.items()),
                  key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words, one space apart, without those that follow the first period of a run."""
    if not runs:
        return " ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return " ".join([words[i] for i in np.flatnonzero(edges[:-1].cumsum() == 0)])


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    ``runs`` lists ``(start, length, period)`` in words, by start and period;
    ``collapsed`` is the text with every run reduced to its first period.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                split = [WORD.findall(text or "") for text in some.column("text").to_pylist()]
                runs = [find_runs(words, least) for words in split]
                listed = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(listed, RUNS), pa.array(map(collapse, split, runs), pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {dict(docs.dtypes)['doc_id']}, "
              "runs array<struct<start: long, length: long, period: long>>, collapsed string")

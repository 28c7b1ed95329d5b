"""Benchmark passages in documents, by one Aho-Corasick automaton over the benchmark.

Texts are lower-cased in A-Z and split into words of ASCII letters and digits
and all characters beyond ASCII. A window is ``width`` consecutive words of a
benchmark item, or all words of a shorter one; a document word inside any
occurrence of a window is hit. A window always holds an aligned run of half its
words, so the automaton stores each item only once, as such runs; a match is
then extended both ways, word by word, and counts if a whole window fits.

Benchmarks of any size are worked off in parts of bounded size, each with an
automaton of its own. Defined cases: a null text has no words; an item without
words has no windows; an item without an id still marks words but isn't named;
items that share an id count once; repeated documents give repeated results;
empty tables give no rows or no hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 13
#: Characters of benchmark text per automaton, which takes some 50 bytes for each.
PART_CHARS = 4_000_000
HITS = "hits array<struct<start:int,end:int>>, items array<string>"

#: Bytes of word characters in lower case; all others become spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


def _joined(words: list[bytes]) -> str:
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


class Passages:
    """Finds windows of benchmark items in documents."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int = WIDTH):
        self.width, self.names = width, [name for name, _ in items]
        self.words = [words_of(text) for _, text in items]
        runs: dict[str, list[tuple[int, int]]] = defaultdict(list)
        half = (width + 1) // 2
        for item, words in enumerate(self.words):
            if 0 < len(words) < width:
                runs[_joined(words)].append((item, 0))
            else:
                for at in range(0, len(words) - half + 1, half):
                    runs[_joined(words[at:at + half])].append((item, at))
        self.automaton = ahocorasick.Automaton()
        for run, places in runs.items():
            self.automaton.add_word(run, (run.count(" ") - 1, places))
        if runs:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit word ranges (ends exclusive, merged) and the items whose windows occur."""
        if not len(self.automaton) or not words:
            return [], set()
        text = _joined(words)
        hits, items, seen = [], set(), {}
        at_char, at_word = 0, 0
        for end, (length, places) in self.automaton.iter(text):
            at_word += text.count(" ", at_char, end)  # words that end before this match does
            at_char = end
            start = at_word - length
            for item, place in places:
                theirs = self.words[item]
                if seen.get((item, start - place), -1) > start:
                    continue  # inside a run that was already extended
                low, high = 0, length
                while start - low > 0 and place - low > 0 and words[start - low - 1] == theirs[place - low - 1]:
                    low += 1
                while start + high < len(words) and place + high < len(theirs) and words[start + high] == theirs[place + high]:
                    high += 1
                seen[(item, start - place)] = start + high
                if low + high >= min(self.width, len(theirs)):
                    hits.append((start - low, start + high))
                    items.add(item)
        merged: list[tuple[int, int]] = []
        for start, end in sorted(hits):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, items


def _scanner(items: list[tuple[str | None, str | None]], width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items, width)
        for batch in batches:
            table = batch.to_pydict()
            counts, hits, names = [], [], []
            for text, earlier, known in zip(table["text"], table["hits"], table["items"]):
                words = words_of(text)
                found, which = passages.find(words)
                counts.append(len(words))
                hits.append([*earlier, *({"start": a, "end": b} for a, b in found)])
                names.append([*known, *{passages.names[i] for i in which if passages.names[i] is not None}])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(names, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "hits", "items"])
    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                  part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id, n_words, n_hit, items, hits, text_key`` for every document.

    ``items`` are the ids found, sorted as strings; ``hits`` are ranges of word
    numbers (see ``original_spans`` for their places in the text).
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // part_chars
    rows = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("hits"),
                       F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        rows = rows.mapInArrow(_scanner([tuple(r) for r in mine], width),
                               f"doc_id {dict(docs.dtypes)['doc_id']}, text string, n_words long, {HITS}")
    # Ranges of several parts may overlap, so words are counted once each.
    hit = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"] - 1)))))
    return rows.select("doc_id", "n_words", hit.cast("long").alias("n_hit"),
                       F.array_sort(F.array_distinct("items")).alias("items"), "hits", F.xxhash64("text").alias("text_key"))


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where ranges of word numbers stand in the text: code points, ends exclusive."""
    starts, ends, inside = [], [], False
    for at, char in enumerate(text + " "):
        word = ord(char) >= 128 or char.isalnum()
        if word and not inside:
            starts.append(at)
        elif inside and not word:
            ends.append(at)
        inside = word
    return [(starts[a], ends[b - 1]) for a, b in ranges]


def is_contaminated(n_hit, n_words, one_in: int = 20):
    """Whether at least one word in ``one_in`` belongs to a benchmark passage."""
    return (n_hit > 0) & (one_in * n_hit >= n_words)

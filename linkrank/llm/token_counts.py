"""Token counts of texts under a unigram piece model, without tokenizing word by word.

A word's tokens are the pieces of its likeliest split, found from the best
score of each of its prefixes. Words with a common start share those scores:
the distinct words of a batch are walked in the order of a trie, depth first,
so each shared prefix is scored once, and the count at each word's end is kept.

Piece probabilities follow Zipf's law over the order of the vocabulary.
Characters that no piece covers count their UTF-8 bytes. Defined cases: a null
or blank text has no words and no tokens; repeated rows give repeated results;
an empty table gives an empty result. Words of any length are scored whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"  # stands for the space before a word
BYTE_SCORE = -25.0


def piece_scores(model: str) -> dict[str, float]:
    """The log-probability of each ordinary piece of a SentencePiece file."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    return {pieces.id_to_piece(i): -math.log(i + 3.0) - math.log(math.log(len(pieces)))
            for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))}


def count_tokens(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """The number of pieces in the likeliest split of each word (ties: the fewest)."""
    longest = max(map(len, scores), default=0)
    best: list[tuple[float, int]] = [(0.0, 0)]  # of each prefix of the current word: score, minus pieces
    counts, before = {}, ""
    for word in sorted(MARK + w for w in words):
        del best[len(commonprefix((before, word))) + 1:]
        for end in range(len(best), len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top = (best[end - 1][0] + size * BYTE_SCORE, best[end - 1][1] - size)
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and (new := (best[start][0] + score, best[start][1] - 1)) > top:
                    top = new
            best.append(top)
        counts[word[1:]] = -best[-1][1]
        before = word
    return counts


def token_counts(docs: DataFrame, model: str, most_words: int = 300_000) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every document.

    ``model`` is the path of a SentencePiece file, the same on all executors. A
    task keeps the counts of up to ``most_words`` distinct words between batches.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, known = piece_scores(model), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                split = [(t or "").split() for t in some.column("text").to_pylist()]
                if len(known) > most_words:
                    known.clear()
                known.update(count_tokens({w for words in split for w in words if w not in known}, scores))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array([len(w) for w in split], pa.int64()),
                     pa.array([sum(map(known.__getitem__, w)) for w in split], pa.int64())],
                    ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_tokens long")

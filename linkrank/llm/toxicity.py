"""Toxicity of texts, scored by a small recurrent network over words and their characters.

A word enters as the sum of a learned vector of its own and those of its
character triples, so unseen forms of a known insult are recognised. Gated
recurrent units read each window of words in both directions, attention weighs
their states into one, and a logistic unit gives the window's probability. A
text is as toxic as at least one of its windows being so. Windows overlap and
cover the text to its end.

The network is trained with numpy on at most ``most_labels`` labelled documents,
up to half of them toxic. Defined cases: a text without words
(null, empty, only signs) scores 0; without labels of both classes every text
does; repeated rows give repeated results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STEP = 64, 48  # words
SIZE, HIDDEN = 12, 8  # of a word's vector, and of the state in each direction
SLOTS = 2**14  # of the words' own vectors, and of those of character triples
AT_ONCE = 512  # windows scored together
_WORD = re.compile(r"\w+")

Weights = dict[str, np.ndarray]


def word_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For lower-case words: the slot of each, the slots of all their character triples, and where each word's start."""
    # One code point a character, a space on both sides of every word.
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    inner = np.flatnonzero(codes[1:-1] != 32)
    mixed = (codes[inner] * np.uint32(0x9E3779B1) ^ codes[inner + 1] * np.uint32(0x85EBCA77)) * np.uint32(
        0xC2B2AE3D) ^ codes[inner + 2] * np.uint32(0x27D4EB2F)
    mixed ^= mixed >> np.uint32(15)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = lengths.cumsum() - lengths
    own = np.add.reduceat(mixed * (mixed | np.uint32(1)), starts, dtype=np.uint32)
    return (own >> np.uint32(18)).astype(np.int64), (mixed % np.uint32(SLOTS)).astype(np.int64), starts


def word_vectors(weights: Weights, own: np.ndarray, triples: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row for each word."""
    scale = np.sqrt(np.diff(starts, append=len(triples)), dtype=np.float32)[:, None]
    return weights["words"][own] + np.add.reduceat(weights["triples"][triples], starts) / scale


def windows_of(n: int) -> list[int]:
    """The first words of the windows over ``n`` words; the last window ends with the text."""
    return [*range(0, max(n - WINDOW, 0), STEP), max(n - WINDOW, 0)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(weights: Weights, x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The log-odds of each window: ``x`` is (word, window, entry), ``there`` marks words that exist.

    With ``keep``, what the gradient needs is put there.
    """
    length, n, _ = x.shape
    both = np.stack([x, x[::-1]])
    mask = np.stack([there, there[::-1]])[..., None].astype(np.float32)
    inputs = both @ weights["in"][:, None] + weights["bias"][:, None, None]
    state = np.zeros((2, n, HIDDEN), np.float32)
    states = np.empty((2, length, n, HIDDEN), np.float32)
    steps = []
    for t in range(length):
        inner = state @ weights["state"]
        gates = _sigmoid(inputs[:, t, :, :2 * HIDDEN] + inner[..., :2 * HIDDEN])
        hold, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        fresh = np.tanh(inputs[:, t, :, 2 * HIDDEN:] + reset * inner[..., 2 * HIDDEN:])
        if keep is not None:
            steps.append((state, inner[..., 2 * HIDDEN:], hold, reset, fresh))
        state = state + mask[:, t] * (1 - hold) * (fresh - state)
        states[:, t] = state
    read = np.concatenate([states[0], states[1, ::-1]], axis=2)
    weight = np.where(there, read @ weights["attend"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[..., None] * read).sum(axis=0)
    if keep is not None:
        keep.update(both=both, mask=mask, steps=steps, read=read, weight=weight, pooled=pooled)
    return pooled @ weights["out"] + weights["level"][0]


def backward(weights: Weights, kept: dict, error: np.ndarray) -> tuple[Weights, np.ndarray]:
    """The gradient of the weights and of ``x``, for the gradient ``error`` of the log-odds."""
    read, weight, both, mask = kept["read"], kept["weight"], kept["both"], kept["mask"]
    grad = {"out": kept["pooled"].T @ error, "level": error.sum(keepdims=True)}
    of_pooled = error[:, None] * weights["out"]
    gain = (read * of_pooled).sum(axis=2)
    of_weight = weight * (gain - (weight * gain).sum(axis=0))
    grad["attend"] = np.einsum("tn,tnh->h", of_weight, read)
    of_read = weight[..., None] * of_pooled + of_weight[..., None] * weights["attend"]
    of_states = np.stack([of_read[..., :HIDDEN], of_read[::-1, :, HIDDEN:]])
    of_inputs = np.empty((*both.shape[:3], 3 * HIDDEN), np.float32)
    grad["state"] = np.zeros_like(weights["state"])
    carried = np.zeros_like(of_states[:, 0])
    for t in range(both.shape[1] - 1, -1, -1):
        state, inner, hold, reset, fresh = kept["steps"][t]
        carried = carried + of_states[:, t]
        new = mask[:, t] * carried
        of_hold = new * (state - fresh) * hold * (1 - hold)
        of_fresh = new * (1 - hold) * (1 - fresh**2)
        of_reset = of_fresh * inner * reset * (1 - reset)
        of_inputs[:, t] = np.concatenate([of_hold, of_reset, of_fresh], axis=2)
        of_inner = np.concatenate([of_hold, of_reset, of_fresh * reset], axis=2)
        grad["state"] += state.transpose(0, 2, 1) @ of_inner
        carried = carried - new * (1 - hold) + of_inner @ weights["state"].transpose(0, 2, 1)
    grad["bias"] = of_inputs.sum(axis=(1, 2))
    grad["in"] = np.einsum("dtni,dtng->dig", both, of_inputs, optimize=True)
    of_both = of_inputs @ weights["in"].transpose(0, 2, 1)[:, None]
    return grad, of_both[0] + of_both[1, ::-1]


def _sum_by(slots: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(slots, column, SLOTS) for column in rows.T], axis=1)


def fit(texts: list[str], toxic: np.ndarray, steps: int = 250, rate: float = 0.01, at_once: int = 32) -> Weights:
    """Weights that fit the labels of whole texts, by ``steps`` Adam steps over ``at_once`` texts each.

    A text's probability is that of at least one toxic window, so the error of
    a toxic text falls on the windows that look it.
    """
    rng = np.random.default_rng(7)
    draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
    weights = {"words": 0.1 * draw(SLOTS, SIZE), "triples": 0.3 * draw(SLOTS, SIZE),
               "in": draw(2, SIZE, 3 * HIDDEN) / SIZE**0.5, "state": draw(2, HIDDEN, 3 * HIDDEN) / HIDDEN**0.5,
               "bias": np.zeros((2, 3 * HIDDEN), np.float32), "attend": 0.1 * draw(2 * HIDDEN),
               "out": draw(2 * HIDDEN) / (2 * HIDDEN)**0.5, "level": np.full(1, -3, np.float32)}
    first = {name: np.zeros_like(w) for name, w in weights.items()}
    second = {name: np.zeros_like(w) for name, w in weights.items()}
    split = [_WORD.findall(text.lower()) for text in texts]
    usable = np.array([i for i, words in enumerate(split) if words])
    order = np.empty(0, np.int64)
    for step in range(1, steps + 1):
        if not len(order):
            order = rng.permutation(usable)
        some, order = order[:at_once], order[at_once:]
        owner, at, there = _lay_out([len(split[i]) for i in some])
        own, triples, starts = word_slots([word for i in some for word in split[i]])
        kept: dict = {}
        # Half of the words show only their characters, so that these are learned too.
        shown = rng.random(len(own)) < 0.5
        vectors = word_vectors(weights, own, triples, starts)
        vectors[~shown] -= weights["words"][own[~shown]]
        odds = forward(weights, vectors[at], there, kept).astype(float)
        clean = np.bincount(owner, np.logaddexp(0, odds))  # minus the log-probability of no toxic window
        error = _sigmoid(odds) * np.where(toxic[some], -1 / np.maximum(np.expm1(clean), 1e-6), 1)[owner] / len(some)
        grad, of_x = backward(weights, kept, error.astype(np.float32))
        of_x = (of_x * there[..., None]).reshape(-1, SIZE)
        of_word = np.stack([np.bincount(at.ravel(), column, len(vectors)) for column in of_x.T], axis=1)
        counts = np.diff(starts, append=len(triples))
        grad["words"] = _sum_by(own[shown], of_word[shown])
        grad["triples"] = _sum_by(triples, np.repeat(of_word / np.sqrt(counts[:, None]), counts, axis=0))
        for name, g in grad.items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g**2 - second[name])
            weights[name] -= (rate * first[name] / (1 - 0.9**step)
                              / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return weights


def _lay_out(lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows over texts laid end to end: their text, their words (word, window), and which of these exist."""
    starts = [windows_of(n) for n in lengths]
    owner = np.repeat(np.arange(len(lengths)), list(map(len, starts)))
    begin = np.cumsum([0, *lengths])
    at = np.arange(min(WINDOW, max(lengths)))[:, None] + np.concatenate(starts) + begin[owner]
    there = at < begin[owner + 1]
    return owner, np.where(there, at, 0), there


def score_texts(weights: Weights, texts: list[str | None], most_words: int = AT_ONCE * STEP) -> np.ndarray:
    """The probability of each text that one of its windows is toxic. Long texts are read in overlapping parts."""
    clean = np.zeros(len(texts))
    owners: list[int] = []
    parts: list[list[str]] = []
    held = 0

    def flush() -> None:
        nonlocal held
        if parts:
            owner, at, there = _lay_out([len(p) for p in parts])
            vectors = word_vectors(weights, *word_slots([word for part in parts for word in part]))
            odds = forward(weights, vectors[at], there).astype(float)
            np.add.at(clean, np.array(owners)[owner], np.logaddexp(0, odds))
        owners.clear()
        parts.clear()
        held = 0

    for i, text in enumerate(texts):
        words = (match[0] for match in _WORD.finditer((text or "").lower()))
        part = list(islice(words, most_words))
        while part:
            owners.append(i)
            parts.append(part)
            held += len(part)
            if held >= most_words:
                flush()
            more = list(islice(words, most_words - WINDOW))
            part = part[STEP - WINDOW:] + more if more else []
    flush()
    return -np.expm1(-clean)


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 2000) -> Weights | None:
    """Weights fitted on labelled documents: ``labels`` holds ``doc_id`` and ``toxic``, a boolean.

    Up to half of them are toxic, the others clean; each kind is picked by a hash
    of the id. None if only one kind is there.
    """
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("id"), "toxic")
    first = lambda kind, n: known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(n)
    toxic = first(True, most_labels // 2)
    picked = toxic.unionAll(first(False, most_labels - toxic.count()))
    # At most most_labels rows are broadcast, and as many texts come back; ids given twice don't raise the bound.
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
            .orderBy(F.xxhash64("id"), F.xxhash64("text")).limit(most_labels).select("text", "toxic").collect())
    rows = [r for r in rows if r["text"] and _WORD.search(r["text"])]
    if len({r["toxic"] for r in rows}) < 2:
        return None
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows]))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 2000) -> DataFrame:
    """``doc_id, score`` of every document: how likely it is toxic, from 0 to 1."""
    weights = train(docs, labels, most_labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = np.zeros(len(texts)) if weights is None else score_texts(weights, texts).round(6)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")

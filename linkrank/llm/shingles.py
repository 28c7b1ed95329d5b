"""Word-shingle sets of whole texts as sorted arrays of 64-bit hashes.

Texts are lower-cased in A-Z only and split on ASCII white space. A text of at
least ``width`` words gives its distinct runs of ``width`` words; a shorter one
gives its whole word sequence as the only member; a text without words, or a
null, gives the empty set.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WIDTH = 5

_PLACES = np.random.default_rng(5).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1) if words else 0
    joined = np.full(runs, min(len(words), width), dtype=np.uint64)
    for k in range(min(width, len(words))):
        joined += hashes[k:k + runs] * _PLACES[k]
    return np.unique(mix(joined))

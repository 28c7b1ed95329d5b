"""SetSketch registers of hashed sets: mergeable, and alike for like sets.

A register holds, on an exponentially spaced scale, the least of the
exponential random numbers that a set's members draw for it. Registers of a
union are the maxima of the registers. Two sets agree in a register at least as
often as their Jaccard similarity, and how often one register exceeds the other
gives a joint maximum-likelihood estimate of the similarity.
"""

from __future__ import annotations

import numpy as np

BASE, RATE = 1.1, 20.0


class SetSketch:
    """Sketches of ``registers`` registers; equal settings give comparable sketches."""

    def __init__(self, registers: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.registers = registers
        self._factor = draw.integers(1, 2**62, registers, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._offset = draw.integers(0, 2**63, registers, dtype=np.uint64)

    def sketch(self, members: np.ndarray) -> np.ndarray:
        """The registers, one byte each, of a set of 64-bit hashes."""
        if not len(members):
            return np.zeros(self.registers, dtype=np.uint8)
        least = np.full(self.registers, 2**64 - 1, dtype=np.uint64)
        for at in range(0, len(members), 256):  # blocks that stay in the processor's cache
            np.minimum(least, (members[at:at + 256, None] * self._factor + self._offset).min(0), out=least)
        exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
        return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union."""
    return np.maximum(a, b)


def _above(x: np.ndarray) -> np.ndarray:
    """The chance that a register exceeds the other, ``x`` being the share of the union only in its set."""
    return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)


def similarity(greater: np.ndarray, less: np.ndarray, equal: np.ndarray,
               n_a: np.ndarray, n_b: np.ndarray, steps: int = 14) -> np.ndarray:
    """The likeliest Jaccard similarities, given how many registers of a are greater, less or equal.

    The log-likelihood is concave, so its maximum is found by golden-section search.
    """
    a = n_a / (n_a + n_b)
    b = 1 - a

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, fewer = _above(a - b * j), _above(b - a * j)
        return (greater * np.log(more) + less * np.log(fewer)
                + equal * np.log(np.maximum(1 - more - fewer, 1e-12)))

    low, high = np.zeros_like(a), np.minimum(a / b, b / a)
    ratio = (np.sqrt(5) - 1) / 2
    for _ in range(steps):
        left, right = high - ratio * (high - low), low + ratio * (high - low)
        rises = likelihood(left) < likelihood(right)
        low, high = np.where(rises, left, low), np.where(rises, high, right)
    return (low + high) / 2

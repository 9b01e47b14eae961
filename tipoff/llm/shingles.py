"""Weighted word shingles of texts, and weighted minimum hashes of them."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np

from tipoff.llm.words import split_words

SHINGLE_WORDS = 5

# Buckets that count in how many texts a shingle occurs: a fixed size, so the
# counts can be sent to every task. A bucket's error is a text's average number
# of shingles over this, as a share of all texts, however large the corpus.
BUCKETS = 1 << 18

# Shares of texts are told apart down to about this one: a shingle in every text
# weighs almost nothing, one in a tenth of them loses a quarter of its weight.
SHARE_FLOOR = 0.1

_rng = np.random.default_rng(20)
_PLACES = _rng.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of the text's distinct shingles and how often each occurs.

    A text of fewer words than a shingle, but not none, is one shingle.
    """
    parts = split_words(text)
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words = _mixed(np.fromiter(map(crc32, parts), np.uint64, len(parts)))
    size = min(size, len(words))
    found = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        found += words[i:len(words) - size + 1 + i] * _PLACES[i]
    return np.unique(_mixed(found), return_counts=True)


def shingle_weights(shares: np.ndarray) -> np.ndarray:
    """Inverse document frequency per bucket, from the share of texts that hold it."""
    return np.log((1 + SHARE_FLOOR) / (np.minimum(shares, 1) + SHARE_FLOOR)).clip(1e-3).astype(np.float32)


def weighted(text: bytes | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's shingles with weights: occurrences times inverse document frequency."""
    found, counts = shingles(text)
    return found, counts * idf[(found & np.uint64(BUCKETS - 1)).astype(np.int64)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over the sum of the larger weight of each shingle; 0 for two empty sets."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    smaller = float(np.minimum(a[1][at_a], b[1][at_b]).sum())
    larger = float(a[1].sum() + b[1].sum()) - smaller
    return smaller / larger if larger else 0.0


def consistent_samples(hashes: int, seed: int = 11) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Improved consistent weighted sampling: ``(shingles, weights) -> samples``.

    Two weighted sets agree in each of the ``hashes`` samples with a chance equal
    to their weighted Jaccard similarity.
    """
    salts = np.random.default_rng(seed).integers(0, 1 << 31, (3, hashes, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    rows = np.arange(hashes)

    def bits(keys: np.ndarray, salt: np.ndarray) -> np.ndarray:
        x = keys * salt
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        x ^= x >> np.uint32(13)
        return x

    def gamma(keys: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Gamma(2, 1) draws: minus the logarithm of a product of two uniform ones."""
        x = bits(keys, salt)
        product = ((x & np.uint32(0xFFFF)).astype(np.float32) + np.float32(0.5))
        x >>= np.uint32(16)
        product *= x.astype(np.float32) + np.float32(0.5)
        product *= np.float32(2.0 ** -32)
        np.log(product, out=product)
        return np.negative(product, out=product)

    def sample(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        best = np.full(hashes, np.inf, np.float32)
        out = np.zeros(hashes, np.uint64)
        keys = (found >> np.uint64(32)).astype(np.uint32)
        logs = np.log(weights).astype(np.float32)
        for start in range(0, len(found), 512):
            part = keys[start:start + 512]
            rate, cost = gamma(part, salts[0]), gamma(part, salts[1])
            np.log(cost, out=cost)
            shift = bits(part, salts[2]).astype(np.float32)
            shift *= np.float32(2.0 ** -32)
            level = logs[start:start + 512] / rate
            level += shift
            np.floor(level, out=level)
            shift -= level
            shift -= np.float32(1)
            shift *= rate
            cost += shift
            at = cost.argmin(axis=1)
            least = cost[rows, at]
            better = least < best
            best[better] = least[better]
            chosen = _mixed(found[start + at] + level[rows, at].astype(np.int64).astype(np.uint64) * _PLACES[7])
            out[better] = chosen[better]
        return out

    return sample

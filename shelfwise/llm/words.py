"""Hashes of words and of runs of words, as numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15


def word_hashes(words: list) -> np.ndarray:
    """A 64-bit hash of each word (bytes or strings)."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


@lru_cache(maxsize=64)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the `length` words that start at each position, where so many are left."""
    count = len(hashes)
    if count < length:
        return np.zeros(0, np.uint64)
    size = 1 << max(12, count.bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, size)[:count])])
    out = (sums[length:] - sums[:-length]) * _powers(pow(BASE, -1, 2**64), size)[: count - length + 1]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))

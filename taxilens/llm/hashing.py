"""Vectorised hashes of the words of a text."""

from __future__ import annotations

import numpy as np

#: A 64-bit odd factor that spreads the bits of a hash.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Random odd factors that make a hash depend on the order of its parts; they repeat after 64 places.
PLACE_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, size=64, dtype=np.uint64) | np.uint64(1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word of an array of bytes."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    data, inside, starts, ends = data[starts[0]:], inside[starts[0]:], starts - starts[0], ends - starts[0]
    places = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    terms = (data.astype(np.uint64) + np.uint64(1)) * PLACE_FACTORS[places & 63] * inside
    sums = np.add.reduceat(terms, starts)
    return (sums ^ (sums >> np.uint64(29))) * MIX + (ends - starts).astype(np.uint64)

"""Words of many texts at once, as spans and hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(19_937)
#: A random odd number for each byte value; A-Z count as a-z.
BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE[65:91] = BYTE[97:123]
#: A random odd number for each place in a short sequence.
PLACE = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``solid`` bytes; a text's border in ``offsets`` ends a word too."""
    framed = np.concatenate([[False], solid, [False]])
    edges = np.flatnonzero(framed[1:] != framed[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends
    inner = offsets[1:-1]
    owner = np.searchsorted(starts, inner, side="right") - 1
    cut = np.unique(inner[(owner >= 0) & (starts[owner] < inner) & (ends[owner] > inner)])
    return np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))


def word_hashes(data: np.ndarray, solid: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data), dtype=np.int64) - np.repeat(
        np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    values = BYTE[data] * np.cumprod(np.full(int(place.max()) + 1, _STEP))[place]
    values[~solid] = 0
    return mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))

"""Word shingles of whole texts as sets of hashes, computed a batch at a time."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes hashed at a time; the arrays in use take some fifty times as much memory.
SEGMENT = 1 << 18
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that the lowest are a random choice."""
    x = (x ^ x >> np.uint64(32)) * _MIX
    x = (x ^ x >> np.uint64(29)) * _MIX
    return x ^ x >> np.uint64(32)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2 ** 64."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word, a run of bytes other than ASCII white space."""
    starts, hashes = [], []
    at = 0
    while at < len(data):
        end = len(data)
        if end - at > SEGMENT:
            cut = data.rfind(b" ", at, at + SEGMENT)
            cut = cut if cut > at else data.find(b" ", at + SEGMENT)
            end = cut + 1 if cut > at else end
        raw = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        up, down = _powers(1 << max(18, len(raw).bit_length()))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
        starts.append(first + at)
        hashes.append(mixed((sums[last] - sums[first]) * down[first]))
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: list[str], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text with fewer than ``size`` words has its whole sequence as one
    shingle; one without words has none.
    """
    encoded = [text.encode("utf-8", "replace").lower() for text in texts]
    starts, words = word_hashes(b" ".join(encoded))
    ends = np.cumsum([len(e) + 1 for e in encoded])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
    weights = [np.uint64(pow(BASE, 3 * k + 1, 1 << 64)) for k in range(size)]
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k, weight in enumerate(weights):
        runs += words[k : len(runs) + k] * weight
    runs = mixed(runs)
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = sum(int(w) * int(k) for w, k in zip(words[a:b], weights)) + int(b - a)
            sets.append(mixed(np.array([whole % (1 << 64)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

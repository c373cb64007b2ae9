"""Hashed word shingles of whole texts and their SuperMinHash signatures.

Words are runs of bytes other than space and the control characters 9 to 13; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd 64-bit multipliers that spread every input bit over the result.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct shingles of a UTF-8 text.

    A text of fewer than ``length`` words is one shingle; no words give none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    length = min(length, len(words))
    count = len(words) - length + 1
    out = hashes[:count] + np.uint64(length)
    for k in range(1, length):
        out = mix(out) + hashes[k:k + count]
    return np.unique(mix(out))


def super_minhash(elements: np.ndarray, owner: np.ndarray, docs: int, size: int) -> np.ndarray:
    """SuperMinHash signatures (``docs`` x ``size``) of many sets at once.

    ``elements`` holds all sets, one after the other, and ``owner`` the number of the set each
    belongs to. In step j every element draws one slot of its own random permutation and a value
    between j and j + 1. A set stops as soon as all its slots are below the next step's values.
    """
    best = np.full(docs * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    order = first = None
    seeds = STEP * np.arange(1, size + 1, dtype=np.uint64)
    for j in range(size):
        draw = mix(elements + seeds[j])
        pick = j + (((draw >> np.uint64(32)) * np.uint64(size - j)) >> np.uint64(32)).astype(np.int64)
        row = np.arange(len(elements))
        if j == 0:
            slot = first = pick
        else:
            if order is None:
                order = np.tile(np.arange(size, dtype=np.uint16), (len(elements), 1))
                order[row, first] = 0
                order[:, 0] = first
            slot = order[row, pick].astype(np.int64)
            order[row, pick] = order[row, j]
        value = (np.uint64(j) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(best, owner * size + slot, value)
        going = best.reshape(docs, size).max(axis=1) >= np.uint64((j + 1) << 32)
        keep = going[owner]
        if not keep.all():
            elements, owner, first = elements[keep], owner[keep], first[keep]
            order = None if order is None else order[keep]
        if not len(elements):
            break
    return best.reshape(docs, size)

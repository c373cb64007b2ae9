"""Place vectors along a Hilbert curve through all of their dimensions."""

from __future__ import annotations

import numpy as np

# Bits per dimension, and where a component's size relative to its vector's falls into another cell.
BITS, EDGES = 2, (-0.7, 0.0, 0.7)


def cells(vectors: np.ndarray) -> np.ndarray:
    """The grid cell of each component, measured by its vector's root mean square."""
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(largest > 0, largest, 1)
    spread = np.sqrt((scaled**2).mean(axis=1, keepdims=True))
    return np.digitize(scaled / np.where(spread > 0, spread, 1), EDGES).astype(np.uint8)


def positions(grid: np.ndarray, bits: int = BITS) -> list[bytes]:
    """How far along the curve each row of ``grid`` lies, as bytes that sort in curve order.

    Every level of the curve is a rotated and mirrored copy of the level above. These turns are undone
    from the coarsest bit down; the Gray code of what is left counts the steps (Skilling, 2004).
    """
    x = grid.T.copy()
    for level in range(bits - 1, 0, -1):
        finer = np.uint8((1 << level) - 1)
        for axis in range(len(x)):
            upper = (x[axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(upper, finer, swap).astype(np.uint8)
            x[axis] ^= swap.astype(np.uint8)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], dtype=np.uint8)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0).astype(np.uint8)
    x ^= turn
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T, axis=1)]

"""Places along a Hilbert curve, which passes all cells of a grid and never jumps."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of every row of ``cells``.

    ``cells`` holds grid coordinates below ``2**bits``, one column for each axis; axes times bits
    are at most 64. The coordinates are turned into the curve's own frame bit by bit, from the
    coarsest cells to the finest, and their bits are then woven into one number.
    """
    axes = [column.astype(np.uint64) for column in cells.T]
    zero = np.uint64(0)
    for bit in range(bits - 1, 0, -1):
        level, below = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for k, axis in enumerate(axes):
            is_upper = (axis & level) != zero
            swapped = np.where(is_upper, zero, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(is_upper, below, swapped)
            if k:
                axes[k] = axis ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] & np.uint64(1 << bit)) != zero, np.uint64((1 << bit) - 1), zero)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << np.uint64(1)) | (((axis ^ turn) >> np.uint64(bit)) & np.uint64(1))
    return key

"""Positions on a Hilbert curve, for whole arrays of grid points."""

from __future__ import annotations

import numpy as np


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve position (uint64) of each row of ``cells``: integer coordinates below ``2**bits``.

    The coordinates are turned into the curve's transposed form, level by level from
    the highest bit: each level reflects or swaps the finer bits of the first axis so
    that neighbouring cells stay neighbours; a Gray decode follows, and the bits of
    all axes are interleaved. ``dimensions * bits`` may be at most 64.
    """
    axes = [np.ascontiguousarray(column, dtype=np.uint64) for column in cells.T]
    if len(axes) * bits > 64:
        raise ValueError("dimensions * bits must not exceed 64")
    for level in range(bits - 1, 0, -1):
        finer = np.uint64((1 << level) - 1)
        for i, axis in enumerate(axes):
            upper = (axis >> np.uint64(level)) & np.uint64(1) == 1
            swap = np.where(upper, np.uint64(0), (axes[0] ^ axis) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint64(level)) & np.uint64(1) == 1,
                          np.uint64((1 << level) - 1), np.uint64(0))
    key = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << np.uint64(1)) | (((axis ^ flips) >> np.uint64(level)) & np.uint64(1))
    return key

"""Min-wise hashing of shingle hashes held in flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def reordered(shingles: np.ndarray, functions: int, seed: int = 11) -> Iterator[np.ndarray]:
    """The same well-mixed 64-bit hashes under ``functions`` fixed random orders.

    Two sets share the smallest value of one order with a chance equal to their Jaccard similarity.
    """
    rng = np.random.default_rng(seed)
    for flip, factor in rng.integers(1, 2 ** 63, (functions, 2), dtype=np.uint64):
        yield (shingles ^ flip) * (factor | np.uint64(1))

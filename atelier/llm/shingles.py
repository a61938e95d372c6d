"""Word shingles as 63-bit numbers, computed inside a task.

A word is a run of characters other than the six ASCII white-space characters,
with A-Z lower-cased; other letters keep their case.  A shingle is `width`
consecutive words.  A text with fewer words is one shingle; a text without
words has none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_EMPTY = np.empty(0, dtype=np.int64)
_STEP = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingle hashes of one text, 63 bits each, in ascending order."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return _EMPTY
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    span = min(width, len(words))
    count = len(words) - span + 1
    total, weight = np.full(count, np.uint64(span)), _STEP
    for i in range(span):
        total += hashes[i:i + count] * weight
        weight = weight * _STEP
    return np.unique(mix(total) >> np.uint64(1)).view(np.int64)

"""Words and word phrases as 64-bit hashes, the common ground of the two text deduplicators.

Words are runs of anything but space, tab, newline, vertical tab, form feed and carriage
return: exactly what ``bytes.split()`` separates.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying loses no information


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words; empty if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, length):
        total *= MULTIPLIER
        total += words[k:k + n]
    return mixed(total)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits, so that ranges of hashes are uniform."""
    h = (h ^ (h >> np.uint64(32))) * MULTIPLIER
    h = (h ^ (h >> np.uint64(29))) * MULTIPLIER
    return h ^ (h >> np.uint64(32))

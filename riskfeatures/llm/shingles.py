r"""Word shingles as sorted arrays of 64-bit hashes.

Words are what stands between blanks after lower-casing.  A shingle is any five words in a
row; a text of one to four words is a single shingle; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
_WEIGHTS = np.uint64(0xC2B2AE3D27D4EB4F) ** np.arange(WORDS, dtype=np.uint64)


def word_hashes(text: Column) -> Column:
    """Hash of each word of a text, in order; null counts as empty."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, from its word hashes."""
    counts = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(counts)
    # Padding lets the last texts be shifted like the others; what runs over a text's end is not used.
    words = np.concatenate([np.asarray(w, np.int64) for w in texts] + [np.zeros(WORDS, np.int64)]).view(np.uint64)
    total = len(words) - WORDS
    full = mix(sum(words[k : k + total] * _WEIGHTS[k] for k in range(WORDS)))
    sets = []
    for count, end in zip(counts, ends, strict=True):
        if count >= WORDS:
            found = np.sort(full[end - count : end - WORDS + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif count:
            short = np.sum(words[end - count : end] * _WEIGHTS[:count], keepdims=True)
            sets.append(mix(short + np.uint64(count)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from cardwatch.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    hash_words,
)


def build_shingle_sets(
    texts: pa.LargeStringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, and the per-text offsets.

    A text with fewer than `width` words produces one shingle of all its words. A text without words produces none.
    """
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    windows = padded[: len(padded) - width]
    for shift in range(1, width):
        windows = splitmix64(windows) + padded[shift : shift + len(windows)]
    counts = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    shingles = splitmix64(
        windows[concat_ranges(offsets[:-1] + width * np.arange(len(texts)), counts)]
    ).view(np.int64)

    shingle_offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(shingle_offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[shingle_offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence[:-1])[shingle_offsets],
    )

"""Word shingles and their min-max hash signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Keeping both yields two unbiased estimates per pass over a set. They are slightly
negatively correlated, so their mean has lower variance than that of two independent minima.
"""

import math

import numpy as np
import pyarrow as pa

from docktide.llm.batches import lengths_to_offsets, reduce_segments
from docktide.llm.hashing import (
    GOLDEN_RATIO_64,
    build_normalization_table,
    mix64,
    hash_words,
)

ROWS_PER_BAND = 6

_NORMALIZATION_TABLE = build_normalization_table(b" \t\n\v\f\r")


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a flat array, with per-text offsets.

    A shingle is ``shingle_words`` consecutive words. Words are split on ASCII whitespace, and A to Z are lowercased.
    A text with fewer words forms a single shingle.
    """
    words, offsets = hash_words(texts, _NORMALIZATION_TABLE)
    counts = np.diff(offsets)
    words_remaining = np.repeat(offsets[1:], counts) - np.arange(len(words))
    shingles = mix64(words)
    for step in range(1, shingle_words):
        shingles = mix64(shingles + np.roll(words, -step) * (words_remaining > step))
    shingles = shingles[
        words_remaining >= np.repeat(np.minimum(counts, shingle_words), counts)
    ]

    offsets = lengths_to_offsets(np.maximum(counts - shingle_words + 1, counts > 0))
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.append(shingles != np.roll(shingles, 1), True)
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def compute_minmax_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one signature row per set: its minimum under each permutation, followed by its maxima."""
    seeds = (
        mix64(np.arange(1, 2 * n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        .astype(np.uint32)
        .reshape(-1, 2)
    )
    values = shingles.astype(np.uint32)
    signatures = np.empty((2, n_permutations, len(offsets) - 1), np.uint32)
    for i, (multiplier, shift) in enumerate(seeds):
        permuted = values * (multiplier | 1) + shift
        signatures[0, i] = reduce_segments(np.minimum, permuted, offsets)
        signatures[1, i] = reduce_segments(np.maximum, permuted, offsets)
    return signatures.reshape(2 * n_permutations, -1).T


def compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, n_bands: int
) -> np.ndarray:
    """Return one row of LSH bucket keys per set.

    No band contains both the minimum and the maximum of a permutation, so the rows within a band are independent.
    """
    bands = compute_minmax_signatures(
        shingles, offsets, n_bands * ROWS_PER_BAND // 2
    ).reshape(-1, n_bands, ROWS_PER_BAND)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(ROWS_PER_BAND):
        keys = mix64(keys + bands[:, :, row])
    return keys


def required_band_count(threshold: float, miss_probability: float) -> int:
    """Return the even band count needed to miss a pair exactly at ``threshold`` with at most ``miss_probability``."""
    if threshold == 1:
        return 2
    return 2 * math.ceil(
        math.log(miss_probability) / math.log1p(-(threshold**ROWS_PER_BAND)) / 2
    )

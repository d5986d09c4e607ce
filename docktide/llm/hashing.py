"""Vectorised 64-bit hashing of words and byte strings over a batch of texts."""

import numpy as np
import pyarrow as pa

from docktide.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def build_normalization_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


def hash_words(
    texts: pa.Array, normalization_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and each text's offsets into those hashes.

    Texts are split on spaces after applying ``normalization_table``.
    """
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(
        np.insert(data, offsets, SPACE).tobytes().translate(normalization_table),
        np.uint8,
    )
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]

    windows = uint64_windows(data)
    hashes = mix64(
        windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_chunks)
    byte_offsets = 8 * concat_ranges(1, n_chunks)
    chunks = (
        windows[starts[word_idx] + byte_offsets]
        & BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_words] += reduce_segments(
        np.add,
        mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_chunks),
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))

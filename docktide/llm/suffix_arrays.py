"""Suffix array construction for a single shard of bytes, using the two-stage sort of Itoh and Tanaka (1999).

Suffixes are compared to a fixed depth and zero-padded past the end of the data. This is enough to find repeats of
that length, and it makes the cost independent of how long the repeats are.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from docktide.llm.batches import lengths_to_offsets, concat_ranges, run_offsets

_COMPARISON_BATCH_SIZE = 1 << 14


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of non-empty ``data``, sorted by the first ``depth`` bytes of each suffix.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They fill the tail of the bucket
    for their first byte. Each L-type suffix is then placed by induced sorting when a bucket scan reaches its successor.
    """
    is_s_type = _is_s_type(data)
    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(
            _prefix_windows(data, depth)[s_suffixes].view(f"S{depth}").ravel(),
            kind="stable",
        )
    ]

    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    tails = bucket_offsets[1:] - s_counts
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[concat_ranges(tails, s_counts)] = s_suffixes

    # The empty suffix sorts first and induces the suffix starting at the last byte.
    heads = bucket_offsets[:-1].copy()
    suffix_array[heads[data[-1]]] = len(data) - 1
    heads[data[-1]] += 1

    def induce_predecessors(suffixes: np.ndarray) -> None:
        induced = suffixes[suffixes > 0] - 1
        induced = induced[~is_s_type[induced]]
        counts = np.bincount(data[induced], minlength=256)
        suffix_array[concat_ranges(heads, counts)] = induced[
            np.argsort(data[induced], kind="stable")
        ]
        heads[:] += counts

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # A single-byte run induces suffixes into its own bucket, so scan the head until it stops growing.
        scan_end = bucket_offsets[byte]
        while scan_end < heads[byte]:
            scan_start, scan_end = scan_end, heads[byte]
            induce_predecessors(suffix_array[scan_start:scan_end])
        induce_predecessors(suffix_array[tails[byte] : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous entry, capped at ``depth``."""
    prefixes = _prefix_windows(data, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int32)
    for start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        batch = prefixes[suffix_array[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. The next differing byte determines the type, so it is constant within a single-byte run."""
    runs = run_offsets(data)
    values = data[runs[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], False), np.diff(runs))


def _prefix_windows(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)

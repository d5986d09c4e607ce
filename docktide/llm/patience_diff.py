"""Patience diff: finds the common blocks of two sequences, anchored on items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise


def find_common_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the aligned blocks in order, as (start in ``earlier``, start in ``later``, length) tuples."""
    matches = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and earlier[i] == later[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and earlier[i_end - 1] == later[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if (
            i < i_end
            and j < j_end
            and (gap_anchors := _find_anchors(earlier[i:i_end], later[j:j_end]))
        ):
            anchors = [(i + left, j + right) for left, right in gap_anchors]
            matches += anchors
            bounds = pairwise([(i - 1, j - 1), *anchors, (i_end, j_end)])
            gaps += [
                (left + 1, next_left, right + 1, next_right)
                for (left, right), (next_left, next_right) in bounds
            ]

    diagonals = groupby(
        enumerate(sorted(matches)),
        lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
    )
    runs = ([match for _, match in entries] for _, entries in diagonals)
    return [(*run[0], len(run)) for run in runs]


def find_copied_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the ``find_common_blocks`` result, followed by moved and repeated blocks that a single alignment misses.

    Each shared item that is still unaligned is matched to its first occurrence in ``earlier`` and extended in both
    directions, so every item of ``later`` that occurs in ``earlier`` is covered by a block. These additional blocks
    may overlap others.
    """
    blocks = find_common_blocks(earlier, later)
    aligned = {j for _, start, length in blocks for j in range(start, start + length)}
    if len(aligned) == len(later):
        return blocks
    first_positions = {earlier[i]: i for i in reversed(range(len(earlier)))}
    end = 0
    for j, item in enumerate(later):
        if j >= end and j not in aligned and item in first_positions:
            start, end, shift = j, j + 1, first_positions[item] - j
            while (
                min(start, start + shift) > 0
                and earlier[start + shift - 1] == later[start - 1]
            ):
                start -= 1
            while (
                end < len(later)
                and end + shift < len(earlier)
                and earlier[end + shift] == later[end]
            ):
                end += 1
            blocks.append((start + shift, start, end - start))
    return blocks


def _find_anchors(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Find the longest common subsequence of the items that occur exactly once on each side, by patience sorting."""
    earlier_counts = Counter(earlier)
    later_counts = Counter(later)
    positions = {
        item: i
        for i, item in enumerate(earlier)
        if later_counts.get(item) == 1 == earlier_counts[item]
    }
    pile_tops, chains = [], []
    for j, item in enumerate(later):
        if item in positions:
            pile = bisect_left(pile_tops, positions[item])
            pile_tops[pile : pile + 1] = [positions[item]]
            chains[pile : pile + 1] = [
                ((positions[item], j), chains[pile - 1] if pile else None)
            ]

    anchors = []
    chain = chains[-1] if chains else None
    while chain:
        anchor, chain = chain
        anchors.append(anchor)
    return anchors[::-1]

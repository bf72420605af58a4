"""Exact longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def longest_common_subsequence(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the ordered index pairs of an LCS of two sequences of 64-bit hashes.

    Items found in only one sequence are filtered out first, which greatly reduces the work for pages of the same site.
    """
    common = set(left).intersection(right)
    left_indices, right_indices = (
        [i for i, item in enumerate(seq) if item in common] for seq in (left, right)
    )
    pairs = _align(
        np.array([left[i] for i in left_indices]),
        np.array([right[j] for j in right_indices]),
        0,
        0,
    )
    return [(left_indices[i], right_indices[j]) for i, j in pairs]


def _align(
    left: np.ndarray, right: np.ndarray, left_offset: int, right_offset: int
) -> Iterator[tuple[int, int]]:
    min_len = min(len(left), len(right))
    prefix_len = int(np.argmin(np.append(left[:min_len] == right[:min_len], False)))
    yield from ((left_offset + i, right_offset + i) for i in range(prefix_len))
    if prefix_len == min_len:
        return
    left, right, left_offset, right_offset = (
        left[prefix_len:],
        right[prefix_len:],
        left_offset + prefix_len,
        right_offset + prefix_len,
    )
    if len(left) == 1:
        yield from (
            (left_offset, right_offset + int(j))
            for j in np.flatnonzero(right == left[0])[:1]
        )
        return
    middle = len(left) // 2
    split = int(
        np.argmax(
            _lengths(left[:middle], right)
            + _lengths(left[middle:][::-1], right[::-1])[::-1]
        )
    )
    yield from _align(left[:middle], right[:split], left_offset, right_offset)
    yield from _align(
        left[middle:], right[split:], left_offset + middle, right_offset + split
    )


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.where(right == item, lengths[:-1] + 1, lengths[1:])
        )
    return lengths

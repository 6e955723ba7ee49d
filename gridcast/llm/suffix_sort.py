"""Merge sort for suffixes, using polynomial prefix hashes for comparisons.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes in logarithmic time, and the next byte determines their order. The
result is verified against the raw bytes, and the sort is retried with another base on a collision.
"""

from collections.abc import Callable, Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridcast.llm.arrays import concat_ranges

# At 1,024 bytes or more, some strings collide modulo 2 ** 64 regardless of the base.
MAX_DEPTH = 1000

_BASES = (
    0x9E3779B97F4A7C15,
    0xBF58476D1CE4E5BB,
    0x94D049BB133111EB,
    0xD6E8FEB86659FD93,
)

# Each merge is split into lanes of this many outputs, and all lanes advance in lockstep.
_LANE_SIZE = 16
_VERIFY_BATCH_SIZE = 1 << 14

Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Vectorized comparator for the first ``depth`` bytes of suffix pairs."""

    def __init__(self, data: np.ndarray, depth: int, base: int):
        self._data, self._depth = data, depth
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._sums[1:])

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the corresponding right suffix."""
        sums = self._sums
        # Scale each side by the other's power to align both hashes to the same offset.
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = sums[left] * left_scale - sums[right] * right_scale
        lcp = np.zeros(len(left), np.int64)
        remaining = self._depth
        while remaining > 1:
            mid = lcp + remaining // 2
            is_equal = (
                sums[left + mid] * left_scale - sums[right + mid] * right_scale
                == start_diff
            )
            lcp = np.where(is_equal, mid, lcp)
            remaining -= remaining // 2
        return self._data[left + lcp] < self._data[right + lcp]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_offsets: np.ndarray,
    depth: int,
    bases: Iterable[int] = _BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the suffixes at ``starts`` by their first ``depth`` bytes within each bucket.

    Returns the sorted starts and a mask of the suffixes that match their predecessor in the same
    bucket on those bytes. Every suffix must be at least ``depth`` bytes long.
    """
    mask = np.ones(len(starts), bool)
    mask[bucket_offsets[:-1]] = False
    successor_idx = np.flatnonzero(mask)
    for base in bases:
        order = _merge_sort(
            starts, bucket_offsets, PrefixHashes(data, depth, base).precedes
        )
        diffs = _compare_bytes(
            data, order[successor_idx - 1], order[successor_idx], depth
        )
        if (diffs >= 0).all():
            mask[successor_idx] = diffs == 0
            return order, mask
    raise ArithmeticError("The prefix hashes collided under every base")


def _compare_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return right minus left at the first differing byte of each suffix pair, or 0 if equal."""
    windows = sliding_window_view(data, depth)
    diffs = np.empty(len(left), np.int16)
    for start in range(0, len(left), _VERIFY_BATCH_SIZE):
        batch = slice(start, start + _VERIFY_BATCH_SIZE)
        diff_pos = (windows[left[batch]] != windows[right[batch]]).argmax(axis=1)
        diffs[batch] = (
            data[right[batch] + diff_pos].astype(np.int16)
            - data[left[batch] + diff_pos]
        )
    return diffs


def _merge_sort(
    items: np.ndarray, bucket_offsets: np.ndarray, precedes: Comparison
) -> np.ndarray:
    """Run a bottom-up merge sort on all buckets at once."""
    items = items.copy()
    sizes = np.diff(bucket_offsets)
    width = 1
    while width < sizes.max(initial=0):
        n_merges = (sizes + width - 1) // (2 * width)
        start = concat_ranges(bucket_offsets[:-1], n_merges, 2 * width)
        end = np.minimum(start + 2 * width, np.repeat(bucket_offsets[1:], n_merges))
        items = _merge(items, start, start + width, end, precedes)
        width *= 2
    return items


def _merge(
    items: np.ndarray,
    start: np.ndarray,
    middle: np.ndarray,
    end: np.ndarray,
    precedes: Comparison,
) -> np.ndarray:
    """Merge each pair of sorted runs ``start:middle`` and ``middle:end``.

    Each lane finds its starting position in both runs by binary search (Green, McColl and Bader,
    "GPU merge path", 2012), so a long merge takes as few array operations as many short ones.
    """
    n_lanes = (end - start + _LANE_SIZE - 1) // _LANE_SIZE
    output_pos = concat_ranges(start, n_lanes, _LANE_SIZE)
    start, middle, end = (np.repeat(bound, n_lanes) for bound in (start, middle, end))
    diagonal = output_pos + middle
    left = np.maximum(start, diagonal - end)
    upper = np.minimum(output_pos, middle)
    while len(lanes := np.flatnonzero(left < upper)):
        probe = (left[lanes] + upper[lanes]) // 2
        search_lower = precedes(items[diagonal[lanes] - probe - 1], items[probe])
        upper[lanes[search_lower]] = probe[search_lower]
        left[lanes[~search_lower]] = probe[~search_lower] + 1
    right, merged = diagonal - left, items.copy()
    for step in range(min(_LANE_SIZE, (end - start).max())):
        take_right = left >= middle
        to_compare = np.flatnonzero(~take_right & (right < end))
        take_right[to_compare] = precedes(
            items[right[to_compare]], items[left[to_compare]]
        )
        is_active = output_pos + step < end
        merged[output_pos[is_active] + step] = items[
            np.where(take_right, right, left)[is_active]
        ]
        left = left + ~take_right
        right = right + take_right
    return merged

"""An R-tree over count vectors that generates candidates for set similarity search.

A set's tokens are hashed into buckets, and its *count vector* holds the token count per bucket. In
each bucket, two sets share at most the smaller count, so the sum of element-wise minima is an upper
bound on their overlap. A node's bounding box gives the same bound for every set in its subtree.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gridcast.llm.arrays import parent_indices

FANOUT = 8


def build_count_vectors(
    hashes: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return one row of bucket counts for each set of token hashes."""
    flat_indices = parent_indices(offsets) * n_buckets + (
        hashes % np.uint64(n_buckets)
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=(len(offsets) - 1) * n_buckets)
    return counts.astype(np.min_scalar_type(counts.max(initial=0))).reshape(
        -1, n_buckets
    )


class _BoundingBoxes(NamedTuple):
    """Bounding box corners and minimum set size for each node of one tree level."""

    low: np.ndarray
    high: np.ndarray
    least_size: np.ndarray


class CountTree:
    """A packed R-tree. The children of node ``i`` start at ``FANOUT * i`` in the next level."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _sort_into_tiles(points, sizes, np.arange(len(points)))
        leaves = points[self._order]
        self._levels = [_BoundingBoxes(leaves, leaves, sizes[self._order])]
        while len(self._levels[0].low) > FANOUT:
            low, high, min_size = self._levels[0]
            child_starts = np.arange(0, len(low), FANOUT)
            low, min_size = (
                np.minimum.reduceat(values, child_starts) for values in (low, min_size)
            )
            self._levels.insert(
                0,
                _BoundingBoxes(low, np.maximum.reduceat(high, child_starts), min_size),
            )

    def search(self, query: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return indices of sets whose Jaccard similarity to the query may reach ``threshold``."""
        query_size = query.sum(dtype=np.int64)
        nodes = np.zeros(1, np.int64)
        for low, high, min_size in self._levels:
            nodes = (FANOUT * nodes[:, None] + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(low)]
            max_overlap = np.minimum(high[nodes], query).sum(axis=1, dtype=np.int64)
            min_union = query_size + min_size[nodes] - max_overlap
            if low is not high:
                min_union = np.maximum(
                    min_union, np.maximum(low[nodes], query).sum(axis=1, dtype=np.int64)
                )
            nodes = nodes[
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            ]
        return self._order[nodes]


def _sort_into_tiles(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Recursively sort and split on the highest-variance dimension to keep bounding boxes tight."""
    if len(indices) <= FANOUT:
        return indices
    coordinates = np.column_stack([sizes[indices], points[indices]]).astype(np.float32)
    indices = indices[
        np.argsort(coordinates[:, coordinates.var(axis=0).argmax()], kind="stable")
    ]
    child_capacity = FANOUT
    while child_capacity * FANOUT < len(indices):
        child_capacity *= FANOUT
    children = np.split(indices, range(child_capacity, len(indices), child_capacity))
    return np.concatenate(
        [_sort_into_tiles(points, sizes, child) for child in children]
    )

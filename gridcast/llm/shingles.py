"""Word shingle sets and a Jaccard similarity join over the documents of a single task."""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

from gridcast.llm.arrays import (
    Texts,
    sizes_to_offsets,
    distinct_per_list,
    concat_ranges,
    mix_hash_bits,
)
from gridcast.llm.rtree import CountTree, build_count_vectors

# At about two shingles per group, count vectors can distinguish a similarity of 0.75 from 0.65.
_SHINGLES_PER_GROUP = 2
_MAX_GROUPS = 1 << 14


def compute_shingle_hashes(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = texts.lowered().words()
    columns, offsets = _shingle_columns(words.hashes(), words.bounds, width)
    return distinct_per_list(_hash_rows(columns), offsets)


class ShingleSets:
    """Shingle sets for a small batch of documents, stored as exact sets and as count vectors."""

    def __init__(self, texts: Texts, width: int):
        words = texts.lowered().words()
        columns, offsets = _shingle_columns(
            words.ids.astype(np.uint64) + 1, words.bounds, width
        )
        shingle_ids, n_distinct = _factorize_rows(columns)
        self._members, self._bounds = distinct_per_list(shingle_ids, offsets)
        self._sizes = np.diff(self._bounds)
        self._is_marked = np.zeros(n_distinct, bool)
        n_groups = min(1 + int(self._sizes.mean()) // _SHINGLES_PER_GROUP, _MAX_GROUPS)
        hashes = mix_hash_bits(self._members.astype(np.uint64))
        self._points = build_count_vectors(hashes, self._bounds, n_groups)

    def join(
        self,
        probes: np.ndarray,
        indexed: np.ndarray,
        threshold: Fraction,
        candidate_filter: Callable[[int], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe with its matching indexed documents and their Jaccard similarities.

        ``candidate_filter(probe)`` returns a mask of the indexed documents for which a match
        would not be redundant.
        """
        tree = CountTree(self._points[indexed])
        for probe in probes.tolist():
            if not (is_eligible := candidate_filter(probe)).any():
                continue
            hits = tree.search(self._points[probe], threshold)
            candidates = indexed[hits[is_eligible[hits]]]
            overlap = self._overlaps(probe, candidates)
            union = self._sizes[probe] + self._sizes[candidates] - overlap
            is_match = overlap * threshold.denominator >= union * threshold.numerator
            if is_match.any():
                yield probe, candidates[is_match], (overlap / union)[is_match]

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._members[self._bounds[probe] : self._bounds[probe + 1]]
        self._is_marked[probe_shingles] = True
        sizes = self._sizes[candidates]
        is_shared = self._is_marked[
            self._members[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._is_marked[probe_shingles] = False
        return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)


def _shingle_columns(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one column per shingle position and per-text offsets. Short texts are zero-padded."""
    n_words = np.diff(offsets)
    n_shingles = np.where(n_words < width, n_words > 0, n_words - width + 1)
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    starts = concat_ranges(
        offsets[:-1] + (width - 1) * np.arange(len(n_words)), n_shingles
    )
    return [padded[shift:][starts] for shift in range(width)], sizes_to_offsets(
        n_shingles
    )


def _hash_rows(columns: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix_hash_bits(hashes + column)
    return hashes


def _factorize_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """Assign a code to each distinct row, falling back to exact comparison on a hash collision."""
    distinct, codes = np.unique(_hash_rows(columns), return_inverse=True)
    representatives = np.empty(len(distinct), np.int64)
    representatives[codes] = np.arange(len(codes))
    if any((column != column[representatives][codes]).any() for column in columns):
        distinct, codes = np.unique(
            np.column_stack(columns), axis=0, return_inverse=True
        )
    return codes.ravel(), len(distinct)

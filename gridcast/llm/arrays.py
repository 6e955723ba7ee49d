"""Vectorized text batch operations on flat NumPy arrays, avoiding loops over bytes or words.

A list of lists is stored as a flat array of values and an array of offsets (``bounds`` in the
dataclasses): list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values that start at ``starts[i]``, ``step`` apart."""
    offsets = sizes_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], sizes_to_offsets(list_sums(is_first[:-1], offsets))


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge those that overlap. Adjacent spans are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def iter_batch_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of lists with up to ``limit`` values in total; longer lists get their own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers without introducing collisions."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the bytes of one list."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_array(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build an Arrow struct array of half-open spans."""
    return pa.StructArray.from_arrays([starts, ends], ["start", "end"])


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each Arrow binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, dictionary-encoded with a per-batch vocabulary."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return hash_binary_values(self.vocabulary)[self.ids]


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes and their offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]].tobytes()

    def __iter__(self) -> Iterator[bytes]:
        return map(self.__getitem__, range(len(self)))

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at the given indices."""
        return Texts.of(binary_array(self.data, self.bounds).take(indices))

    def batches(self, max_bytes: int) -> Iterator["Texts"]:
        """Yield batches of about ``max_bytes`` in order, without splitting any text."""
        for start, end in iter_batch_ranges(self.bounds, max_bytes):
            offsets = self.bounds[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lowered(self) -> "Texts":
        """Return the texts with only ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.bounds)

    def is_blank(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def words(self) -> TokenizedTexts:
        """Tokenize the texts on ASCII whitespace."""
        in_word = ~self.is_blank()
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[self.bounds] = True
        is_start = in_word & after_boundary[:-1]
        word_bytes = self.data[in_word]
        word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        encoded = binary_array(word_bytes, word_offsets).dictionary_encode()
        offsets = sizes_to_offsets(list_sums(is_start, self.bounds))
        return TokenizedTexts(encoded.indices.to_numpy(), offsets, encoded.dictionary)

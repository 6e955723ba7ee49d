"""Exact substring deduplication using a distributed suffix sort.

A *window* is the first ``min_bytes`` of a suffix, and its *anchor* is its minimizer: the short
substring with the smallest hash. Equal windows have the same anchor at the same offset, so the
suffix array can be built per bucket, and suffixes whose anchor occurs only once can be skipped.

1. Count anchors across the corpus.
2. Extract consecutive windows that share a repeated anchor as a *segment*. Identical segments are
   deduplicated before and after the shuffle, since their suffixes would sort the same way.
3. Sort the suffixes of each anchor (``suffix_sort``). A window that equals its predecessor is a
   duplicate.
4. To handle skew, distribute the segments of a hot (``crowded``) anchor across all tasks in step 3.
   The first occurrences from each task go through a second sort, bucketed by window hash.
5. Join the duplicate spans back to their shards and remove them from the texts.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridcast.llm.arrays import (
    Texts,
    binary_array,
    sizes_to_offsets,
    list_array,
    list_sums,
    parent_indices,
    iter_batch_ranges,
    concat_ranges,
    run_offsets,
    mix_hash_bits,
    span_array,
    merge_overlapping_spans,
    hash_binary_values,
)
from gridcast.llm.frames import ddl_to_arrow_schema
from gridcast.llm.shards import SHARD_BYTES, CorpusCounts, Shards, group_round_robin
from gridcast.llm.suffix_sort import MAX_DEPTH, sort_suffixes

# Each row covers ``size`` bytes from ``start`` in a shard's concatenated texts. Rows with
# ``content`` are segments to be sorted by the task for their ``slot``; the rest are known duplicates.
_SEGMENT_DDL = (
    "slot int, shard int, start long, size long, "
    "doc_id long, anchor long, anchor_at long, crowded boolean, content binary"
)
_RESULT_DDL = (
    "doc_id long, n_bytes long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
)

# Windows per chunk when computing anchors, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _CHUNK_SIZE - 1)
_SORT_BATCH_BYTES = 1 << 20


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, at offset ``anchor_at`` in the first window."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd: int = 4096,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by byte offset. Substrings are matched against the
    original input and never cross documents. Anchors with more than ``crowd`` occurrences are
    treated as hot keys and distributed across tasks. ``crowd`` and ``shard_bytes`` affect
    performance only, not the result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges) and
    ``kept_bytes`` for each input row. A removed span may split a UTF-8 sequence.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with
    the same id are ordered by text, so the second of two identical rows is a duplicate. Null ids
    sort last. Other columns are ignored, and empty input produces empty output.
    """
    if not 8 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must lie between 8 and {MAX_DEPTH}")
    shards = Shards.of(docs, id_col, text_col, shard_bytes)
    search = _DuplicateSearch(
        min_bytes, crowd, shards.count, shard_bytes, ddl_to_arrow_schema(_SEGMENT_DDL)
    )

    def sort_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in search.sort_slot(batches):
            yield from table.to_batches()

    segments = shards.with_counts(search.anchors, search.cut_segments, _SEGMENT_DDL)
    sorted_by_anchor = group_round_robin(segments, "slot").applyInArrow(
        sort_slot, _SEGMENT_DDL
    )
    repeats = group_round_robin(sorted_by_anchor, "slot").applyInArrow(
        sort_slot, _SEGMENT_DDL
    )
    remove_spans = partial(_remove_duplicate_spans, ddl_to_arrow_schema(_RESULT_DDL))
    return shards.join(
        repeats.select("shard", "start", "size"), remove_spans, _RESULT_DDL
    )


class _DuplicateSearch:
    """Executor-side steps of the duplicate substring search."""

    def __init__(
        self,
        window_bytes: int,
        crowd: int,
        n_slots: int,
        shard_bytes: int,
        schema: pa.Schema,
    ):
        self._window = window_bytes
        self._crowd = crowd
        self._n_slots = n_slots
        self._schema = schema
        self._held_rows = shard_bytes // window_bytes
        self._anchor_bytes = next(
            (size for size in (32, 16) if 3 * size <= window_bytes), 8
        )

    def anchors(self, texts: Texts) -> np.ndarray:
        """Return the hash of every anchor in a shard."""
        hashes = [runs.anchor for runs in self._runs(texts)]
        return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)

    def cut_segments(self, shard: pa.Table, counts: CorpusCounts) -> pa.Table:
        """Extract the segments around a shard's repeated anchors."""
        texts = Texts.of(shard["text"])
        tables = [self._schema.empty_table()]
        doc_ids = shard["doc_id"].fill_null(2**63 - 1).to_numpy()
        for runs in self._runs(texts):
            occurrences = counts.of(runs.anchor)
            start, n_windows, anchor, anchor_at = (
                column[occurrences > 1] for column in runs
            )
            segments = self._segments(
                _substrings(texts.data, start, n_windows + self._window - 1),
                anchor,
                crowded=occurrences[occurrences > 1] > self._crowd,
                shard=np.full(len(start), shard["shard"][0].as_py()),
                start=start,
                doc_id=doc_ids[np.searchsorted(texts.bounds, start, "right") - 1],
                anchor_at=anchor_at,
            )
            # Deduplicate early: text with a short period yields a segment for nearly every window.
            tables += (
                self._combine_equal(segments)
                if len(start) > _CHUNK_SIZE // 16
                else [segments]
            )
        return self._joined(*self._combine_equal(pa.concat_tables(tables)))

    def sort_slot(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield a slot's duplicate spans and, for hot anchors, each window's first occurrence.

        Duplicates are emitted incrementally, so only distinct segments accumulate in memory.
        """
        buffer = self._schema.empty_table()
        max_rows = self._held_rows
        for batch in batches:
            buffer = pa.concat_tables([buffer, pa.table(batch).cast(self._schema)])
            if buffer.num_rows > max_rows:
                buffer, *repeats = self._combine_equal(buffer)
                max_rows = max(max_rows, 2 * buffer.num_rows)
                yield self._joined(*repeats)
        segments, *results = self._combine_equal(buffer)
        row_offsets = run_offsets(segments["anchor"].to_numpy())
        byte_offsets = sizes_to_offsets(segments["size"].to_numpy())[row_offsets]
        for first, last in iter_batch_ranges(byte_offsets, _SORT_BATCH_BYTES):
            results += self._sort(segments[row_offsets[first] : row_offsets[last]])
        yield self._joined(*results)

    def _sort(self, segments: pa.Table) -> list[pa.Table]:
        """Sort the suffixes of ``segments``, which must be ordered by anchor and corpus position."""
        content = Texts.of(segments["content"])
        shard, start, doc_id, anchor, anchor_at, crowded = (
            segments[name].to_numpy()
            for name in ("shard", "start", "doc_id", "anchor", "anchor_at", "crowded")
        )
        offsets = content.bounds[:-1]
        n_windows = np.diff(content.bounds) - self._window + 1
        suffixes = concat_ranges(offsets, n_windows)
        first_bucket = parent_indices(run_offsets(anchor)) * self._window + anchor_at
        buckets = np.repeat(first_bucket + offsets, n_windows) - suffixes
        sort_keys = np.sort(buckets << 32 | suffixes)
        suffixes, is_repeat = sort_suffixes(
            content.data,
            sort_keys & 0xFFFFFFFF,
            run_offsets(sort_keys >> 32),
            self._window,
        )
        segment_idx = parent_indices(content.bounds)[suffixes]
        position = suffixes + (start - offsets)[segment_idx]
        repeats = self._repeats(
            shard[segment_idx[is_repeat]], position[is_repeat], self._window
        )
        needs_second_pass = crowded[segment_idx] & ~is_repeat
        segment_idx = segment_idx[needs_second_pass]
        windows = _substrings(
            content.data,
            suffixes[needs_second_pass],
            np.full(len(segment_idx), self._window),
        )
        second_pass_segments = self._segments(
            windows,
            hash_binary_values(windows),
            crowded=np.zeros(len(segment_idx), bool),
            shard=shard[segment_idx],
            start=position[needs_second_pass],
            doc_id=doc_id[segment_idx],
            anchor_at=np.zeros(len(segment_idx), np.int64),
        )
        return [repeats, second_pass_segments]

    def _runs(self, texts: Texts) -> Iterator[_AnchorRuns]:
        for offset in range(0, len(texts.data) - self._window + 1, _CHUNK_SIZE):
            chunk = texts.data[offset : offset + _CHUNK_SIZE + self._window - 1]
            hashes = _substring_hashes(chunk, self._anchor_bytes)
            # Pack the position into the low bits so that ties resolve to the leftmost hash.
            packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
            minima = _sliding_minimum(packed, self._window - self._anchor_bytes + 1)
            anchor_pos = (minima & _POSITION_MASK).astype(np.int64)
            first, last = np.searchsorted(
                texts.bounds, [offset + 1, offset + len(chunk)]
            )
            for end in (texts.bounds[first:last] - offset).tolist():
                anchor_pos[max(0, end - self._window + 1) : end] = -1
            run_bounds = run_offsets(anchor_pos)
            in_one_text = anchor_pos[run_bounds[:-1]] >= 0
            start = run_bounds[:-1][in_one_text]
            n_windows = np.diff(run_bounds)[in_one_text]
            # Rehash: minimum hashes are all small and would be skewed toward the first few slots.
            anchor = mix_hash_bits(hashes[anchor_pos[start]])
            yield _AnchorRuns(
                offset + start, n_windows, anchor, anchor_pos[start] - start
            )

    def _combine_equal(self, table: pa.Table) -> list[pa.Table]:
        """Return first occurrences sorted by anchor and corpus position, then duplicate spans."""
        segments, repeats = _split_by_null_content(table)
        sort_keys = [
            segments[name].to_numpy() for name in ("start", "shard", "doc_id", "anchor")
        ]
        order = np.lexsort(sort_keys)
        codes = (
            segments["content"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_first = np.zeros(len(order), bool)
        is_first[np.unique(codes[order], return_index=True)[1]] = True
        duplicate_idx = order[~is_first]
        spans = (
            segments[name].to_numpy()[duplicate_idx]
            for name in ("shard", "start", "size")
        )
        return [segments.take(order[is_first]), repeats, self._repeats(*spans)]

    def _joined(self, *tables: pa.Table) -> pa.Table:
        """Concatenate the tables and merge overlapping duplicate spans."""
        segments, repeats = _split_by_null_content(pa.concat_tables(tables))
        spans = (repeats[name].to_numpy() for name in ("shard", "start", "size"))
        return pa.concat_tables([segments, self._repeats(*spans)]).combine_chunks()

    def _segments(
        self, content: pa.Array, anchor: np.ndarray, crowded, **columns
    ) -> pa.Table:
        shuffle_key = anchor.copy()
        shuffle_key[crowded] = hash_binary_values(content.filter(crowded))
        columns |= {
            "anchor": anchor.view(np.int64),
            "crowded": crowded,
            "content": content,
        }
        columns |= {
            "slot": shuffle_key % np.uint64(self._n_slots),
            "size": pc.binary_length(content),
        }
        return pa.table(columns, self._schema)

    def _repeats(
        self, shard: np.ndarray, start: np.ndarray, size: np.ndarray | int
    ) -> pa.Table:
        starts = shard.astype(np.int64) << 32 | start
        starts, ends = merge_overlapping_spans(starts, starts + size)
        span_cols = {
            "slot": starts >> 32,
            "shard": starts >> 32,
            "start": starts & 0xFFFFFFFF,
        }
        null_cols = {
            field.name: pa.nulls(len(starts), field.type) for field in self._schema
        }
        return pa.table(null_cols | span_cols | {"size": ends - starts}, self._schema)


def _split_by_null_content(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    return table.filter(table["content"].is_valid()), table.filter(
        table["content"].is_null()
    )


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    view = memoryview(data)
    ends = (starts + sizes).tolist()
    joined = b"".join([view[start:end] for start, end in zip(starts.tolist(), ends)])
    return binary_array(np.frombuffer(joined, np.uint8), sizes_to_offsets(sizes))


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes at every position. ``size`` must be 8 times a power of two."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix_hash_bits(uint64_view)
    hashed_bytes = 8
    while hashed_bytes < size:
        hashes = mix_hash_bits(hashes[:-hashed_bytes]) + hashes[hashed_bytes:]
        hashed_bytes *= 2
    return mix_hash_bits(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _remove_duplicate_spans(
    schema: pa.Schema, shard: pa.Table, repeats: pa.Table
) -> pa.Table:
    texts = Texts.of(shard["text"])
    starts = repeats["start"].to_numpy()
    starts, ends = merge_overlapping_spans(starts, starts + repeats["size"].to_numpy())
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | np.isin(starts[1:], texts.bounds)
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    span_offsets = np.searchsorted(starts, texts.bounds)
    doc_starts = texts.bounds[parent_indices(span_offsets)]
    n_bytes = np.diff(texts.bounds)
    n_removed = list_sums(ends - starts, span_offsets)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    spans = list_array(span_array(starts - doc_starts, ends - doc_starts), span_offsets)
    kept_bytes = binary_array(
        texts.data[keep_mask], sizes_to_offsets(n_bytes - n_removed)
    )
    return pa.table([shard["doc_id"], n_bytes, n_removed, spans, kept_bytes], schema)

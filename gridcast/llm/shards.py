"""Partition a corpus into shards and give each shard the global counts of its repeated hashes.

A corpus has far more shingles or anchors than documents, too many to shuffle as rows. Instead, each
shard pre-aggregates its hashes and sends them packed, four bytes each, to *slots* (hash partitions)
that sum the counts. This avoids skew: even a hot hash produces at most one entry per shard.

There are as many slots as shards, so the collision rate is independent of corpus size, about one
in several thousand. Collisions can cause overcounting but never undercounting.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gridcast.llm.arrays import Texts, binary_array, list_sums, run_offsets
from gridcast.llm.frames import ddl_to_arrow_schema, named, text_bytes
from gridcast.operators.skew import get_shuffle_partitions

SHARD_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 64
_PACKED_COUNTS_DDL = "shard int, slot int, hashes binary, counts binary"
_PACKED_COUNTS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "slot": pa.int32(),
        "hashes": pa.binary(),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class CorpusCounts:
    """Corpus-wide occurrence counts for the hashes in one shard."""

    n_slots: int
    fingerprints: np.ndarray
    counts: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the count of each hash. Counts are consistent across shards."""
        if not len(self.counts):
            return np.ones(len(hashes), np.uint32)
        lookup_keys = _compute_fingerprints(hashes, self.n_slots)
        indices = np.minimum(
            np.searchsorted(self.fingerprints, lookup_keys), len(self.counts) - 1
        )
        return np.where(
            self.fingerprints[indices] == lookup_keys, self.counts[indices], 1
        )


@dataclass(frozen=True)
class Shards:
    """A sharded corpus: rows of ``shard``, ``doc_id`` and ``text`` (bytes), and the shard count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, docs: DataFrame, id_col: str, text_col: str, shard_bytes: int
    ) -> "Shards":
        """Hash-partition whole documents by id into shards of about ``shard_bytes``."""
        texts_df = docs.select(
            named(id_col).cast("long").alias("doc_id"),
            text_bytes(text_col).alias("text"),
        )
        n_bytes = (
            texts_df.agg(F.sum(F.length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        n_partitions = get_shuffle_partitions(docs)
        n_shards = n_partitions * (1 + n_bytes // (n_partitions * shard_bytes))
        shard_key = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
        return cls(
            texts_df.withColumn(
                "shard", F.pmod(shard_key, F.lit(n_shards)).cast("int")
            ),
            n_shards,
        )

    def join(self, other: DataFrame, combine_fn: Callable, ddl: str) -> DataFrame:
        """Cogroup each shard (sorted by id and text) with ``other`` and apply ``combine_fn``."""

        def combine_sorted(shard: pa.Table, other_rows: pa.Table) -> pa.Table:
            return combine_fn(_sort_shard(shard), other_rows)

        cogrouped = group_round_robin(self.rows, "shard").cogroup(
            group_round_robin(other, "shard")
        )
        return cogrouped.applyInArrow(combine_sorted, ddl)

    def with_counts(
        self,
        hash_fn: Callable[[Texts], np.ndarray],
        combine_fn: Callable[[pa.Table, CorpusCounts], pa.Table],
        ddl: str,
    ) -> DataFrame:
        """Count ``hash_fn`` hashes globally, then pass each shard and its counts to ``combine_fn``."""
        n_slots = self.count
        schema = ddl_to_arrow_schema(ddl)

        def count_hashes(shard: pa.Table) -> pa.Table:
            hashes = hash_fn(Texts.of(_sort_shard(shard)["text"]))
            fingerprints, counts = np.unique(
                _compute_fingerprints(hashes, n_slots), return_counts=True
            )
            return _pack(
                np.full(len(counts), shard["shard"][0].as_py()), fingerprints, counts
            )

        def combine_with_counts(shard: pa.Table, parcels: pa.Table) -> pa.Table:
            _, fingerprints, counts = _unpack(parcels.sort_by("slot"))
            return combine_fn(shard, CorpusCounts(n_slots, fingerprints, counts)).cast(
                schema
            )

        partial_counts_df = group_round_robin(self.rows, "shard").applyInArrow(
            count_hashes, _PACKED_COUNTS_DDL
        )
        repeated_hashes_df = group_round_robin(partial_counts_df, "slot").applyInArrow(
            _aggregate_repeated_hashes, _PACKED_COUNTS_DDL
        )
        return self.join(repeated_hashes_df, combine_with_counts, ddl)


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by shard or slot id. Unlike hashing, round-robin gives each task equally many groups."""
    return df.repartitionById(get_shuffle_partitions(df), group_col).groupBy(group_col)


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _compute_fingerprints(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with its slot id, keeping the low 32 bits."""
    high = (hashes >> np.uint64(32)).astype(np.int64)
    low = hashes.astype(np.uint32)
    return (high * n_slots >> 32) << 32 | low


def _aggregate_repeated_hashes(parcels: pa.Table) -> pa.Table:
    """Sum one slot's counts and emit totals above one for each shard that contains the hash."""
    shards, fingerprints, counts = _unpack(parcels)
    order = np.argsort(fingerprints)
    group_offsets = run_offsets(fingerprints[order])
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(
        list_sums(counts[order], group_offsets), np.diff(group_offsets)
    )
    is_repeated = totals > 1
    return _pack(shards[is_repeated], fingerprints[is_repeated], totals[is_repeated])


def _pack(shards: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray) -> pa.Table:
    slots = fingerprints >> 32
    offsets = run_offsets(shards << 32 | slots)
    hashes = binary_array(fingerprints.astype(np.uint32), offsets)
    counts = binary_array(np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets)
    return pa.table(
        [shards[offsets[:-1]], slots[offsets[:-1]], hashes, counts],
        _PACKED_COUNTS_SCHEMA,
    )


def _unpack(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = Texts.of(parcels["hashes"])
    counts = Texts.of(parcels["counts"])
    sizes = np.diff(hashes.bounds) // 4
    partition_keys = np.array(
        [parcels[name].to_numpy() for name in ("shard", "slot")], np.int64
    )
    shards, slots = np.repeat(partition_keys, sizes, axis=1)
    return (
        shards,
        slots << 32 | hashes.data.view(np.uint32),
        counts.data.view(np.uint32),
    )

"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks. Block ``j`` (0-based) of a source with weight ``w``
is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned
the released block with the earliest deadline. After any ``t`` slots, a source's block count then
differs from ``w * t`` by less than one (Baruah, Cohen, Plaxton and Varvel, 1996).

Every source has its own weight and blocks, regardless of the number of sources. Slots are computed
on the executors, and each document is mapped to a block by its rank within its source.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.frames import named, materialize
from gridcast.llm.pfair import Cohort, PfairSchedule
from gridcast.operators.skew import get_shuffle_partitions

# Fractional weights are scaled so that the smallest equals this value. It is divisible by every
# integer up to 16, so simple ratios stay exact.
_WEIGHT_SCALE = 720_720_000

# Each slot range boundary carries one entry per cohort. Ranges are widened to stay within this limit.
_MAX_BOUNDARY_ENTRIES = 1_000_000

_SLICES_PER_PARTITION = 4
_SORT_KEY_RANGE = 1 << 62
_OUTPUT_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)
_BLOCK_SCHEMA = (
    "stream long, target_weight double, block long, release long, deadline long, slot long, "
    "is_last boolean"
)


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    max_lift: float = 2.0,
    block_size: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add scheduling columns that give each row's position in the mix.

    ``weights`` are relative shares of the documents. By default, a source's weight is its document
    count to the power ``1 / temperature``, which upweights small sources. These default weights
    are capped at ``max_lift`` times the source's share of the corpus, so at least about
    ``1 / max_lift`` of the corpus is selected. The sources stay on the executors: only their
    distinct sizes are collected, and ``n`` rows have fewer than ``sqrt(2 * n)`` of those.

    The new columns are ``target_weight``; the row's ``block`` of ``block_size`` documents; that
    block's ``release``, ``deadline`` and ``slot``; the row's ``position`` in the mix; and
    ``selected``. The mix ends at the first slot whose source is exhausted, because the weights
    cannot be maintained after that. Later rows are not selected. A source's last block may be partial.

    A null source is treated like any other. Sources without a positive weight get weight 0 and are
    not scheduled, and weights for absent sources are ignored. Texts are never read. Duplicate rows
    and rows with equal or null ids get consecutive ranks. Empty input produces empty output. Other
    columns pass through unless a new column has the same name.
    """
    if min(block_size, max_lift) < 1 or temperature <= 0:
        raise ValueError("block_size and max_lift start at 1, temperature above 0")
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")
    source = named(source_col).cast("string")
    # Wrap the source name in a struct to make the join key null-safe.
    rows = docs.select(
        F.struct(source.alias("name")).alias("source"),
        named(id_col).alias("id"),
        F.struct("*").alias("row"),
    )
    source_counts = rows.groupBy("source").agg(F.count("*").alias("size"))
    if weights is None:
        streams = _assign_stream_ids(source_counts)
        size_counts = sorted(streams.groupBy("size").count().collect(), reverse=True)
        shares = _to_integer_shares(
            _compute_temperature_weights(size_counts, temperature, max_lift)
        )
    else:
        names = [name for name in weights if weights[name] > 0]
        name = F.col("source.name")
        streams = _assign_stream_ids(
            source_counts.filter(
                name.isin(names) | (name.isNull() & F.lit(None in names))
            )
        )
        stream_rows = sorted(streams.select("stream", "size", name).collect())
        size_counts = [(row.size, 1) for row in stream_rows]
        shares = _to_integer_shares([weights[row.name] for row in stream_rows])

    # Append an empty sentinel block to each source. The first sentinel scheduled ends the mix.
    schedule = PfairSchedule(
        [
            Cohort(n, -(-size // block_size) + 1, share)
            for (size, n), share in zip(size_counts, shares)
        ]
    )
    if schedule.end * block_size >= 1 << 63:
        raise ValueError("the weights are too far apart for 64-bit positions")
    blocks = _schedule_blocks(docs.sparkSession, schedule)
    cutoff_slot = blocks.filter("is_last").agg(F.min("slot")).first()[0] or 0

    ranked = _rank_within_source(rows, streams, seed).withColumn(
        "block", F.expr(f"rank div {block_size}")
    )
    scheduled = ranked.join(blocks, ["stream", "block"], "left")
    return scheduled.select(
        *[
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in _OUTPUT_COLUMNS
        ],
        F.coalesce("target_weight", F.lit(0.0)).alias("target_weight"),
        F.when(F.isnotnull("slot"), F.col("block")).alias("block"),
        "release",
        "deadline",
        "slot",
        (F.col("slot") * block_size + F.col("rank") % block_size).alias("position"),
        F.coalesce(F.col("slot") < cutoff_slot, F.lit(False)).alias("selected"),
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options
) -> DataFrame:
    """Return the rows selected by ``schedule_sources`` with ``options``, unchanged and in mix order."""
    rows = docs.select(
        named(id_col).alias("doc_id"),
        named(source_col).alias("source"),
        F.struct("*").alias("row"),
    )
    return (
        schedule_sources(rows, **options)
        .filter("selected")
        .orderBy("position")
        .select("row.*")
    )


def pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period of ``sum(shares)``, breaking ties by source order."""
    schedule = PfairSchedule([Cohort(1, share, share) for share in shares])
    slots = [[] for _ in shares]
    for source, *_, slot, _ in schedule.blocks((0, schedule.end)):
        slots[source].append(slot)
    return slots


def _schedule_blocks(spark: SparkSession, schedule: PfairSchedule) -> DataFrame:
    """Assign a slot to every block of every source, using one task per slot range."""
    max_boundaries = _MAX_BOUNDARY_ENTRIES // max(1, len(schedule.cohorts))
    slot_ranges = schedule.stretches(
        min(spark.sparkContext.defaultParallelism, max_boundaries + 1)
    )
    parallelize = spark.sparkContext.parallelize
    n_tasks = max(1, len(slot_ranges))
    backlogs = schedule.backlogs(
        parallelize(slot_ranges, n_tasks).map(schedule.free_slots).collect()
    )
    blocks_rdd = parallelize(zip(slot_ranges, backlogs), n_tasks).flatMap(
        lambda task: schedule.blocks(*task)
    )
    return materialize(
        spark.createDataFrame(blocks_rdd, _BLOCK_SCHEMA, verifySchema=False), "blocks"
    )


def _assign_stream_ids(source_counts: DataFrame) -> DataFrame:
    """Assign consecutive 0-based ``stream`` ids to sources, by descending size and then by name."""
    ordered = source_counts.orderBy(F.desc("size"), "source").withColumns(
        {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    # Range partition bounds are sampled, so materialize the partitions before reading them twice.
    sources = materialize(ordered, "sources")
    partition_stats = sources.groupBy("part").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    offset = F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("first")
    with_offsets = sources.join(
        F.broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    return with_offsets.select(
        "source", "size", (F.col("serial") + F.col("shift")).alias("stream")
    )


def _compute_temperature_weights(
    size_counts: Sequence[tuple[int, int]], temperature: float, max_lift: float
) -> list[float]:
    """Return the per-source sampling weight for each (size, source count) pair.

    Weights sum to 1 over all sources. Weight above a small source's cap is redistributed to
    larger sources.
    """
    total = sum(size * n for size, n in size_counts)
    max_size = max((size for size, _ in size_counts), default=1)
    raw_weights = [(size / max_size) ** (1 / temperature) for size, _ in size_counts]
    order = sorted(
        range(len(size_counts)), key=lambda i: raw_weights[i] / size_counts[i][0]
    )
    cumulative_weights = list(
        accumulate(raw_weights[i] * size_counts[i][1] for i in order)
    )
    caps, remaining, scale = (
        [max_lift * size / total for size, _ in size_counts],
        1.0,
        0.0,
    )
    for i in reversed(order):
        scale = remaining / cumulative_weights.pop()
        if scale * raw_weights[i] <= caps[i]:
            break
        remaining -= size_counts[i][1] * caps[i]
    return [min(scale * raw_weight, cap) for raw_weight, cap in zip(raw_weights, caps)]


def _to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to proportional integers, each accurate to nine significant digits."""
    if not all(weights):
        raise ValueError("the weights are too far apart for 64-bit positions")
    if not any(weight % 1 for weight in weights):
        return [int(weight) for weight in weights]
    unit = Fraction(float(min(weights))) / _WEIGHT_SCALE
    return [round(Fraction(float(weight)) / unit) for weight in weights]


def _rank_within_source(rows: DataFrame, streams: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``stream`` and its 0-based ``rank`` in the shuffled order of its source.

    The sort key range is split into separately ranked slices, so no task holds an entire source.
    """
    slice_width = _SORT_KEY_RANGE // (
        _SLICES_PER_PARTITION * get_shuffle_partitions(rows)
    )
    keyed = rows.withColumn(
        "key", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(_SORT_KEY_RANGE))
    )
    sliced = keyed.withColumn("slice", F.expr(f"key div {slice_width}"))
    running_count = F.sum("count").over(Window.partitionBy("source").orderBy("slice"))
    slice_counts = sliced.groupBy("source", "slice").count()
    offsets = slice_counts.select(
        "source", "slice", (running_count - F.col("count")).alias("offset")
    )
    offsets = offsets.join(streams.select("source", "stream"), "source", "left")
    rank_in_slice = F.row_number().over(
        Window.partitionBy("source", "slice").orderBy("key", "id")
    )
    rank = F.col("offset") + rank_in_slice - 1
    return sliced.join(offsets, ["source", "slice"]).withColumn("rank", rank)

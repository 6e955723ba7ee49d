"""Skew-aware joins and windows for raw data, where a single hot key may dominate the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast.workspace import materialize

NUM_SALTS = 32

# One task sorts this many rows in well under a second, so a smaller series is never split.
MIN_HOT_ROWS = 100_000

# Maximum number of items that Spark's frequent-items sketch (approx_top_k) can track.
_MAX_TRACKED_KEYS = 1_000_000

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are too few input splits to run costly work on all cores."""
    spark = df.sparkSession
    n_files = len(df.inputFiles())
    n_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if n_files >= n_cores or (
        n_files and _estimated_bytes(df) >= n_cores * split_bytes
    ):
        return df
    return df.repartition(n_cores, key)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a lookup table to raw rows while avoiding partition skew.

    A small lookup is broadcast. A large one is replicated across ``NUM_SALTS`` salts. Each row's
    salt is a hash of ``spread_by``, so partitioning is deterministic across task retries.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), "left")
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALTS)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated, [*on, "_salt"], "left").drop("_salt")


def skew_join_unique(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    min_hot_rows: int = MIN_HOT_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Join raw rows to a lookup table that has unique join keys but is too large to salt.

    Hot keys use a broadcast join against their few lookup rows, which avoids shuffling them.
    """
    is_hot = _hot_key_predicate(df, on, min_hot_rows)
    if is_hot is None:
        return df.join(lookup, list(on), how)
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), list(on), how
    )
    return df.filter(~is_hot).join(lookup, list(on), how).unionByName(hot_joined)


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows, handling skewed series.

    ``order`` must be unique within a series. Series with hot keys are range-partitioned into
    slices; all others use a regular window.
    """
    series_window = Window.partitionBy(*keys).orderBy(*order)
    is_hot = _hot_key_predicate(df, keys, min_hot_rows)
    if is_hot is None:
        return df.withColumns(build_columns(series_window))
    non_skewed = df.filter(~is_hot).withColumns(build_columns(series_window))
    return non_skewed.unionByName(
        _apply_window_by_slice(df.filter(is_hot), keys, order, lookback, build_columns)
    )


def _hot_key_predicate(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> Column | None:
    """Return a predicate matching hot keys, or ``None`` if there are none.

    A key is hot if its row count exceeds both the average partition size and ``min_rows``, so
    there are fewer hot keys than partitions. They are detected eagerly with a single-pass sketch.
    A miscount or hash collision only affects a key's execution strategy, never the result.
    """
    n_partitions = get_shuffle_partitions(df)
    key_hash = F.xxhash64(*keys)
    max_tracked = min(100 * n_partitions, _MAX_TRACKED_KEYS)
    top_k = F.call_function(
        "approx_top_k", key_hash, F.lit(n_partitions), F.lit(max_tracked)
    )
    n_rows, counts = df.agg(F.count("*"), top_k).first()
    hot_hashes = [
        key for key, count in counts if count > max(n_rows / n_partitions, min_rows)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _apply_window_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Compute window columns separately for each range-partitioned slice.

    The first ``lookback`` rows of each slice are recomputed using the preceding slices' last rows.
    """
    n_slices = get_shuffle_partitions(df)
    partitioned = df.repartitionByRange(n_slices, *keys, *order)
    # Range bounds are sampled, so materialize the slices to keep both reads consistent.
    materialized = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    # Duplicate rows compress so well that AQE would otherwise coalesce the slices.
    slices = materialized.repartitionById(n_slices, "_slice")
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    flagged = slices.withColumns(
        {
            "_is_head": F.row_number().over(slice_window) <= lookback,
            "_is_tail": F.lead("_slice", lookback).over(slice_window).isNull(),
        }
    )
    interior_rows = flagged.withColumns(build_columns(slice_window)).filter(
        ~F.col("_is_head")
    )
    boundary_rows = (
        flagged.filter(F.col("_is_head") | F.col("_is_tail"))
        .withColumns(build_columns(Window.partitionBy(*keys).orderBy(*order)))
        .filter("_is_head")
    )
    return interior_rows.unionByName(boundary_rows).drop(
        "_slice", "_is_head", "_is_tail"
    )

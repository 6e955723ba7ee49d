"""Gaps-and-islands operators: consecutive runs, missing hours and interval merging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.clock import add_minutes, hour_number, hour_start
from gridcast.operators import time_ordered_window, cumulative_frame
from gridcast.operators.grid import Span

_WORD_BITS = 6
_WORD_HOURS = 1 << _WORD_BITS


def consecutive_runs(
    hourly: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column] = (),
    time: str = "ts",
) -> DataFrame:
    """Return ``run_start``, ``run_end`` and ``n_hours`` per maximal run of consecutive hours."""
    run_id = hour_number(time) - F.row_number().over(time_ordered_window(keys, time))
    return (
        hourly.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min(time).alias("run_start"),
            F.max(time).alias("run_end"),
            F.count("*").alias("n_hours"),
            *aggregates,
        )
        .drop("_run")
    )


def find_gaps(
    readings: DataFrame,
    keys: Sequence[str],
    is_valid: Column,
    span: Span,
    time: str = "ts",
) -> DataFrame:
    """Find the maximal runs of hours in ``span`` where a series has no valid reading.

    Returns ``gap_start``, ``gap_end``, ``n_hours`` and ``place``, the gap's position in the span.
    Readings must be on the hour and within the span; duplicates are allowed. They are packed into
    a bitmap (one bit per hour) before the shuffle, and only run boundaries are unpacked.
    """
    hour = F.col("_hour")
    bits = F.col("_bits")
    bit = F.col("_bit")
    bit_offset = F.pmod(hour, _WORD_HOURS).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bitmaps = (
        readings.withColumn("_hour", hour_number(time))
        .groupBy(*keys, F.shiftright(hour, _WORD_BITS).alias("_word"))
        .agg(F.bit_or(F.when(is_valid, mask).otherwise(0)).alias("_bits"))
    )
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    run_ends = bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    # An all-zero word emits one row with a null hour, so series with no valid readings are kept.
    boundaries = (
        bitmaps.withColumn(
            "_bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_HOURS - 1)))
        )
        .filter(
            (F.getbit(run_starts.bitwiseOR(run_ends), bit) == 1)
            | ((bits == 0) & (bit == 0))
        )
        .select(
            *keys,
            F.when(bits != 0, F.col("_word") * _WORD_HOURS + bit).alias("_hour"),
            (F.getbit(run_starts, bit) == 1).alias("_opens"),
        )
    )
    return _gaps_between(boundaries, keys, span)


def _gaps_between(boundaries: DataFrame, keys: Sequence[str], span: Span) -> DataFrame:
    """Return the gaps before each run of valid hours and after the last run."""
    window = time_ordered_window(keys, "_hour")
    hour = F.col("_hour")
    first = F.col("_first")
    last = F.col("_last")
    start = F.col("_gap.start")
    end = F.col("_gap.end")

    def build_gap(last_valid: Column, gap_end: Column) -> Column:
        return F.struct(
            F.coalesce(last_valid + 1, first).alias("start"), gap_end.alias("end")
        )

    gaps = F.array(
        F.when(F.col("_opens"), build_gap(F.col("_previous"), hour - 1)),
        F.when(F.col("_is_last"), build_gap(hour, last)),
    )
    gap_position = (
        F.when((start == first) & (end == last), "whole")
        .when(start == first, "leading")
        .when(end == last, "trailing")
        .otherwise("inner")
    )
    window_cols = {
        "_previous": F.lag(hour).over(window),
        "_is_last": F.lead("_opens").over(window).isNull(),
    }
    return (
        boundaries.withColumns(window_cols)
        .withColumns({"_first": span.first, "_last": span.last})
        .withColumn("_gap", F.explode(gaps))
        .filter(start <= end)
        .select(
            *keys,
            hour_start(start).alias("gap_start"),
            hour_start(end).alias("gap_end"),
            (end - start + 1).alias("n_hours"),
            gap_position.alias("place"),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap_minutes: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge intervals in each series that overlap or are at most ``max_gap_minutes`` apart."""
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn(
            "_breaks", F.col(start) > add_minutes(prev_max_end, max_gap_minutes)
        )
        .withColumn("_run", F.count_if("_breaks").over(cumulative_frame(window)))
        .groupBy(*keys, "_run")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("_run")
    )

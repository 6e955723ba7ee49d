"""Dense hourly grids. Missing rows are generated within each partition to avoid shuffling them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gridcast.functions.clock import (
    Instant,
    ceil_hour,
    hour_number,
    hour_start,
    instant,
    to_utc_datetime,
)
from gridcast.operators import time_ordered_window
from gridcast.operators.skew import get_shuffle_partitions

IS_ADDED = "is_added"
SOURCE_HOUR = "_own_hour"
NEXT_HOUR = "_next_hour"
GRID_HOUR = "_grid_hour"

# Long gaps are exploded in chunks of this many hours to limit the size of each array.
_CHUNK_HOURS = 8192


def scalar_aggregates(df: DataFrame, *aggregates: Column) -> list[Column]:
    """Return global aggregates as scalar subquery columns, computed lazily in a single pass."""
    row = df.agg(
        F.struct(*(expr.alias(f"_{i}") for i, expr in enumerate(aggregates)))
    ).scalar()
    return [row[f"_{i}"] for i in range(len(aggregates))]


def within_range_of(df: DataFrame, col_name: str = "ts") -> Column:
    """Check whether a column is between its min and max in ``df``. Enables scan pruning."""
    return F.col(col_name).between(
        df.agg(F.min(col_name)).scalar(), df.agg(F.max(col_name)).scalar()
    )


@dataclass(frozen=True)
class Span:
    """An inclusive range of hour numbers, with lazily evaluated column expressions as bounds."""

    first: Column
    last: Column

    @classmethod
    def of(cls, df: DataFrame, time_col: str = "ts") -> "Span":
        """Return the span of hours covering the earliest and latest timestamps in ``df``."""
        return cls(
            *scalar_aggregates(
                df, hour_number(F.min(time_col)), hour_number(F.max(time_col))
            )
        )

    @property
    def n_hours(self) -> Column:
        """The number of hours in the span."""
        return self.last - self.first + 1


@dataclass(frozen=True)
class HourRange:
    """Optional inclusive bounds for a grid. An unset bound is inferred from the data."""

    first: Instant | None = None
    last: Instant | None = None

    def __post_init__(self):
        if (
            self.first
            and self.last
            and to_utc_datetime(self.first) > to_utc_datetime(self.last)
        ):
            raise ValueError(
                f"The first hour {self.first} lies after the last, {self.last}"
            )

    def holds(self, time_col: str = "ts") -> Column:
        """Check whether a timestamp is within the bounds. Nulls pass only if no bound is set."""
        in_range = F.lit(True)
        if self.first:
            in_range &= F.col(time_col) >= instant(self.first)
        if self.last:
            in_range &= F.col(time_col) <= instant(self.last)
        return in_range

    def span(self, data_span: Span) -> Span:
        """Return the span of whole hours within the bounds, using ``data_span`` for unset ones."""
        return Span(
            (
                hour_number(ceil_hour(instant(self.first)))
                if self.first
                else data_span.first
            ),
            hour_number(instant(self.last)) if self.last else data_span.last,
        )


ALL_HOURS = HourRange()


def explode_hours(
    df: DataFrame,
    window: WindowSpec,
    span: Span | None,
    time_col: str,
    extra_window_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Repeat each row for every ``GRID_HOUR`` from ``SOURCE_HOUR`` to ``NEXT_HOUR`` (exclusive).

    The first and last rows of each series are extended to the bounds of ``span``, and hours outside
    it are dropped. Rows with a null source hour only keep an otherwise empty series on the grid.
    ``extra_window_cols`` are additional columns to compute in the same pass over ``window``.
    """
    source_hour = F.col(SOURCE_HOUR)
    next_hour = F.col(NEXT_HOUR)
    window_cols = {
        NEXT_HOUR: F.lead(source_hour).over(window),
        "_is_first": F.lag(source_hour).over(window).isNull(),
        "_is_last": F.lead(F.lit(False), default=True).over(window),
    }
    if span is None:
        start = source_hour
        stop = F.coalesce(next_hour - 1, source_hour)
    else:
        start = F.greatest(F.when(~F.col("_is_first"), source_hour), span.first)
        stop = F.least(next_hour - 1, span.last)
    has_hours = (source_hour.isNotNull() | F.col("_is_last")) & (
        F.col("_start") <= F.col("_stop")
    )
    is_source_hour = F.col(GRID_HOUR).eqNullSafe(source_hour)
    timestamp = F.when(is_source_hour, F.col(time_col)).otherwise(hour_start(GRID_HOUR))
    chunk_starts = F.when(has_hours, F.sequence("_start", "_stop", F.lit(_CHUNK_HOURS)))
    chunk_hours = F.sequence(
        "_start", F.least(F.col("_start") + (_CHUNK_HOURS - 1), "_stop")
    )
    return (
        df.withColumns({**window_cols, **(extra_window_cols or {})})
        .withColumns({"_start": start, "_stop": stop})
        .withColumn("_start", F.explode(chunk_starts))
        .withColumn(GRID_HOUR, F.explode(chunk_hours))
        .withColumns({time_col: timestamp, IS_ADDED: ~is_source_hour})
    )


def forward_fill(
    hourly_df: DataFrame,
    keys: Sequence[str],
    span: Span | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Forward-fill missing hours from the preceding row, flagging the new rows as ``is_added``.

    ``hourly_df`` must have one row per series and whole hour. The first row of each series is also
    backfilled to the start of ``span``. Without a span, each series keeps its own time range.
    """
    source_df = hourly_df.withColumn(SOURCE_HOUR, hour_number(time_col))
    grid_df = explode_hours(
        source_df, time_ordered_window(keys, SOURCE_HOUR), span, time_col
    )
    return grid_df.select(*hourly_df.columns, IS_ADDED)


def densify(
    hourly_df: DataFrame,
    keys: Sequence[str],
    span: Span | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Add a row with null values for each hour of ``span`` that is missing from a series."""
    value_cols = [name for name in hourly_df.columns if name not in (*keys, time_col)]
    return (
        forward_fill(hourly_df, keys, span, time_col)
        .withColumns(
            {name: F.when(~F.col(IS_ADDED), F.col(name)) for name in value_cols}
        )
        .drop(IS_ADDED)
    )


def key_combinations(df: DataFrame, key_col: str, code_col: str) -> DataFrame:
    """Return the Cartesian product of the distinct ``key_col`` and ``code_col`` values.

    Keys are hashed into buckets and the codes are replicated to every bucket, so this runs as an
    evenly distributed equi-join and neither side has to fit on a single executor.
    """
    n_buckets = get_shuffle_partitions(df)
    keys_df = (
        df.select(key_col)
        .distinct()
        .withColumn("_tile", F.pmod(F.hash(key_col), F.lit(n_buckets)))
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    codes_df = df.select(code_col).distinct().withColumn("_tile", all_buckets)
    return keys_df.join(codes_df, "_tile").drop("_tile")

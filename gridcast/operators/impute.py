"""Imputation strategies for a panel with one row per series and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.clock import hour_number, mean_time
from gridcast.operators import time_ordered_window, unbounded_frame
from gridcast.operators.grid import (
    GRID_HOUR,
    IS_ADDED,
    NEXT_HOUR,
    SOURCE_HOUR,
    Span,
    explode_hours,
)


def interpolate_linear(
    hourly_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    span: Span | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Fill nulls and missing hours by linear interpolation between the nearest observations.

    Hours in ``span`` before a series' first or after its last observation take that value, and an
    all-null series stays null. Observations outside the span are still used for interpolation.
    Without a span, each series runs from its first to its last observation. Imputed rows are
    flagged ``is_added``, and their other columns are copied from the preceding observation.
    """
    window = time_ordered_window(keys, SOURCE_HOUR)
    source_hour = F.col(SOURCE_HOUR)
    start_value = F.col(value_col)
    source_df = hourly_df.withColumn(
        SOURCE_HOUR, F.when(start_value.isNotNull(), hour_number(time_col))
    )
    grid_df = explode_hours(
        source_df, window, span, time_col, {"_end": F.lead(value_col).over(window)}
    )
    hour = F.col(GRID_HOUR)
    interpolated = start_value + (F.col("_end") - start_value) * (
        hour - source_hour
    ) / (F.col(NEXT_HOUR) - source_hour)
    filled_df = grid_df.withColumn(
        value_col, F.coalesce(F.when(hour > source_hour, interpolated), start_value)
    )
    return filled_df.select(*hourly_df.columns, IS_ADDED)


def zero_fill_empty_series(
    hourly_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    time_col: str = "ts",
) -> DataFrame:
    """Fill all-null series with 0, leaving nulls in other series unchanged."""
    window = unbounded_frame(time_ordered_window(keys, time_col))
    return hourly_df.withColumns(
        {
            name: F.coalesce(name, F.when(F.count(name).over(window) == 0, 0.0))
            for name in value_cols
        }
    )


def impute_neighbour_mean(
    dense_df: DataFrame, keys: Sequence[str], value_col: str, time_col: str = "ts"
) -> DataFrame:
    """Fill each isolated null with the mean of its two neighbours, and all other nulls with 0.

    Adds an ``origin`` column: ``reported``, ``neighbours`` or ``zero``.
    """
    window = time_ordered_window(keys, time_col)
    origin = (
        F.when(F.col(value_col).isNotNull(), "reported")
        .when(F.col("_mean").isNotNull(), "neighbours")
        .otherwise("zero")
    )
    return (
        dense_df.withColumn(
            "_mean",
            (F.lag(value_col).over(window) + F.lead(value_col).over(window)) / 2,
        )
        .withColumns(
            {"origin": origin, value_col: F.coalesce(value_col, "_mean", F.lit(0.0))}
        )
        .drop("_mean")
    )


def impute_timestamp_mean(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Replace null timestamps with the mean timestamp of ``df`` and flag them ``was_missing``."""
    mean_ts = df.agg(mean_time(time_col)).scalar()
    return df.withColumns(
        {
            "was_missing": F.col(time_col).isNull(),
            time_col: F.coalesce(time_col, mean_ts),
        }
    )

"""Rolling sums and means over row-based window frames. Incomplete frames yield null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast.functions.numbers import finite
from gridcast.operators.skew import MIN_HOT_ROWS, WindowColumns, with_lookback_columns

AGGREGATES = ("sum", "mean")


def _nan_if_invalid(value: str) -> Column:
    """Replace null and non-finite values with NaN.

    NaN propagates through sums, which avoids counting the valid values in each frame.
    """
    return F.coalesce(finite(value), F.lit(math.nan))


def _full_window_aggregates(
    n: int, lag: int, aggregates: Sequence[str], prefix: str
) -> WindowColumns:
    """Return a builder for aggregates of ``_value`` over ``n`` rows ending ``lag`` rows back."""
    if n < 1:
        raise ValueError(f"A rolling frame needs at least one row, not {n}")
    for name in aggregates:
        if name not in AGGREGATES:
            raise ValueError(
                f"Unknown aggregate {name!r}; choose from {', '.join(AGGREGATES)}"
            )

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        total = F.sum("_value").over(window.rowsBetween(1 - n - lag, -lag))
        total = F.when(
            F.row_number().over(window) >= n + lag, F.nanvl(total, F.lit(None))
        )
        return {
            f"{prefix}_{name}": total / n if name == "mean" else total
            for name in aggregates
        }

    return build_columns


def rolling_trailing(
    readings: DataFrame,
    keys: Sequence[str],
    value: str,
    n: int,
    aggregates: Sequence[str] = AGGREGATES,
    order: Sequence[str] = ("ts",),
    prefix: str = "rolling",
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Aggregate the trailing ``n`` rows of each series, including the current row.

    Raw readings can be skewed, so an oversized series is split across tasks.
    """
    build_columns = _full_window_aggregates(n, 0, aggregates, prefix)
    prepared = readings.withColumn("_value", _nan_if_invalid(value))
    return with_lookback_columns(
        prepared, keys, order, n - 1, build_columns, min_hot_rows
    ).drop("_value")


def rolling_same_hour(
    hourly: DataFrame,
    keys: Sequence[str],
    value: str,
    n: int,
    aggregates: Sequence[str] = AGGREGATES,
    time: str = "ts",
    prefix: str = "rolling",
) -> DataFrame:
    """Aggregate the previous ``n`` rows with the same hour of day in each hourly series."""
    build_columns = _full_window_aggregates(n, 1, aggregates, prefix)
    same_hour_window = Window.partitionBy(*keys, "_hour_of_day").orderBy(time)
    return (
        hourly.withColumns(
            {"_value": _nan_if_invalid(value), "_hour_of_day": F.hour(time)}
        )
        .withColumns(build_columns(same_hour_window))
        .drop("_value", "_hour_of_day")
    )


def rolling_same_hour_weekday(
    hourly: DataFrame,
    keys: Sequence[str],
    value: str,
    n: int,
    aggregates: Sequence[str] = AGGREGATES,
    time: str = "ts",
    prefix: str = "rolling",
) -> DataFrame:
    """Aggregate the previous ``n`` rows with the same hour and weekday in each hourly series."""
    by_weekday = hourly.withColumn("_weekday", F.weekday(time))
    result = rolling_same_hour(
        by_weekday, [*keys, "_weekday"], value, n, aggregates, time, prefix
    )
    return result.drop("_weekday")

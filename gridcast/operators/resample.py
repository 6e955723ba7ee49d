"""Resample raw readings to hourly series, using a single aggregation with map-side combine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.clock import round_hour
from gridcast.functions.numbers import finite, or_zero


def _with_hour_window(df: DataFrame, time: str) -> DataFrame:
    """Add ``_hour``, the one-hour window containing each timestamp, and drop null timestamps.

    A tumbling window uses integer arithmetic, which is much cheaper than extracting date parts.
    """
    return df.withColumn("_hour", F.window(time, "1 hour"))


def _time_if_on_hour_else(time: str, fallback: Column) -> Column:
    return F.when(F.col(time) == F.col("_hour.start"), F.col(time)).otherwise(fallback)


def filter_on_hour(readings: DataFrame, time: str = "ts") -> DataFrame:
    """Keep rows whose timestamp is exactly on the hour."""
    return (
        _with_hour_window(readings, time)
        .filter(F.col(time) == F.col("_hour.start"))
        .drop("_hour")
    )


def with_closing_hour(points: DataFrame, time: str = "end_time") -> DataFrame:
    """Add ``ts``, the timestamp rounded up to the hour, and drop rows with a null timestamp."""
    hour_ceiling = _time_if_on_hour_else(time, F.col("_hour.end"))
    return _with_hour_window(points, time).withColumn("ts", hour_ceiling).drop("_hour")


def sum_by_closing_hour(
    points: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    label_cols: Sequence[str],
    value: str = "quantity",
    time: str = "end_time",
) -> DataFrame:
    """Sum readings by ``ts``, their timestamp rounded up to the hour; all-null hours sum to 0.

    ``label_cols`` are taken from each hour's first row by ``order``, even if they are null.
    """
    return (
        with_closing_hour(points, time)
        .groupBy(*keys, "ts")
        .agg(
            F.min_by(F.struct(*label_cols), F.struct(*order)).alias("_first"),
            or_zero(F.sum(value)).alias(value),
        )
        .select(*keys, "ts", "_first.*", value)
    )


def sum_by_nearest_hour(
    readings: DataFrame, keys: Sequence[str], value: str = "quantity", time: str = "ts"
) -> DataFrame:
    """Sum finite values by nearest hour (0 if there are none) and count rows as ``n_rows``."""
    return (
        _with_hour_window(readings, time)
        .groupBy(*keys, _time_if_on_hour_else(time, round_hour(time)).alias(time))
        .agg(or_zero(F.sum(finite(value))).alias(value), F.count("*").alias("n_rows"))
    )


def mean_by_whole_hour(
    readings: DataFrame, keys: Sequence[str], value: str = "quantity", time: str = "ts"
) -> DataFrame:
    """Average finite values and count ``n_rows`` per hour, using only on-the-hour readings."""
    return (
        filter_on_hour(readings, time)
        .groupBy(*keys, time)
        .agg(F.avg(finite(value)).alias(value), F.count("*").alias("n_rows"))
    )


def mean_power_by_hour(
    points: DataFrame, keys: Sequence[str], start: str, value: str = "quantity"
) -> DataFrame:
    """Average the readings that start within each hour, with ``ts`` set to the end of the hour.

    Unlike a sum, ``mean_mw`` does not depend on a zone's reporting frequency.
    """
    return (
        _with_hour_window(points, start)
        .groupBy(*keys, F.col("_hour.end").alias("ts"))
        .agg(F.avg(value).alias("mean_mw"), F.count(value).alias("n_values"))
    )

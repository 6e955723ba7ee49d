"""Chronological row numbering and train/test splits."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import floor_fraction
from gridcast.operators import time_ordered_window, unbounded_frame

TRAIN = "train"
TEST = "test"


def _add_row_numbers(hourly: DataFrame, first: int, time: str) -> tuple[DataFrame, int]:
    """Return the DataFrame with a global ``row_no`` column, and its total row count.

    Rows are numbered within each month, then offset by the row counts of earlier months. Only
    the monthly counts (twelve per year) are collected to the driver.
    """
    by_month = hourly.withColumn("_month", F.year(time) * 12 + F.month(time))
    counts = dict(sorted(by_month.groupBy("_month").count().collect()))
    offsets = list(accumulate(counts.values(), initial=first - 1))[:-1]
    offset_map = F.map_from_arrays(
        F.lit(np.array(list(counts), "i4")), F.lit(np.array(offsets, "i8"))
    )
    row_no = offset_map[F.col("_month")] + F.row_number().over(
        time_ordered_window(["_month"], time)
    )
    return by_month.select(row_no.alias("row_no"), *hourly.columns), sum(
        counts.values()
    )


def add_row_index(hourly: DataFrame, first: int = 0, time: str = "ts") -> DataFrame:
    """Add a chronological ``row_no`` starting at ``first``. Expects one row per hour."""
    return _add_row_numbers(hourly, first, time)[0]


def chronological_split(
    hourly: DataFrame, train_ratio: float = 0.8, time: str = "ts"
) -> DataFrame:
    """Add ``row_no`` and ``split``: ``floor(train_ratio * n)`` ``train`` rows, then ``test``."""
    numbered, n_rows = _add_row_numbers(hourly, 0, time)
    is_train = F.col("row_no") < floor_fraction(F.lit(n_rows), train_ratio)
    return numbered.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def _trend_and_train_size_columns(
    keys: Sequence[str], test_ratio: float, time: str
) -> dict[str, Column]:
    window = time_ordered_window(keys, time)
    n_rows = F.count("*").over(unbounded_frame(window))
    trend = F.row_number().over(window).cast("long")
    return {"trend": trend, "_n_train": n_rows - floor_fraction(n_rows, test_ratio)}


def _with_is_train(numbered: DataFrame) -> DataFrame:
    return numbered.withColumn("is_train", F.col("trend") <= F.col("_n_train")).drop(
        "_n_train"
    )


def series_holdout(
    hourly: DataFrame, keys: Sequence[str], test_ratio: float = 0.2, time: str = "ts"
) -> DataFrame:
    """Add ``trend`` (1 to n) and ``is_train`` to each series.

    The last ``floor(test_ratio * n)`` rows of each series are held out.
    """
    return _with_is_train(
        hourly.withColumns(_trend_and_train_size_columns(keys, test_ratio, time))
    )


def holdout_with_history(
    hourly: DataFrame,
    keys: Sequence[str],
    lookback: int,
    test_ratio: float = 0.2,
    time: str = "ts",
) -> DataFrame:
    """Return the :func:`series_holdout` test rows and the preceding ``lookback`` training rows."""
    numbered = hourly.withColumns(_trend_and_train_size_columns(keys, test_ratio, time))
    return _with_is_train(
        numbered.filter(F.col("trend") > F.col("_n_train") - lookback)
    )

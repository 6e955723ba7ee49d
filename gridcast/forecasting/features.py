"""Forecasting features as a table, for inspection and for use with other estimators.

:func:`gridcast.forecasting.fit.fit_models` computes the same features per block instead, because
a table with 72 lags per row is 72 times the size of the input series.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.forecasting.blocks import get_block_id, assign_blocks
from gridcast.forecasting.spec import (
    CALENDAR_FEATURES,
    DEFAULT_LAGS,
    DEFAULT_TEST_SHARE,
)
from gridcast.functions import prevent_inlining
from gridcast.functions.seasons import seasonal_fourier
from gridcast.operators import time_ordered_window, unbounded_frame
from gridcast.operators.ordering import series_holdout

_LAG_BLOCK_HOURS = 1024


def build_feature_table(
    dense_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n_lags: int = DEFAULT_LAGS,
    test_share: float = DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Build trend, Fourier terms, ``lags`` (newest first) and ``is_train`` for each hour.

    Hours without a full lag history are dropped. ``dense_df`` must have a value for every hour of
    every series. The seasonal periods are the series' maximum week of year and day of month.
    """
    series_window = unbounded_frame(time_ordered_window(keys))
    periods = (
        F.max(part("ts")).over(series_window) for part in (F.weekofyear, F.dayofmonth)
    )
    df = series_holdout(dense_df, keys, test_share).withColumns(
        seasonal_fourier("ts", *periods)
    )

    # Slicing one array per block is several times faster than a sliding window of 72 rows.
    columns = ["trend", "ts", value_col, *CALENDAR_FEATURES[1:], "is_train"]
    blocks = (
        assign_blocks(df, n_lags, _LAG_BLOCK_HOURS, position="trend")
        .groupBy(*keys, "block")
        .agg(
            F.sort_array(F.collect_list(F.struct(*columns)), asc=False).alias(
                "newest_first"
            )
        )
        .withColumn("values", prevent_inlining(F.col("newest_first")[value_col]))
    )
    return (
        blocks.select(
            *keys, "block", "values", F.posexplode("newest_first").alias("index", "row")
        )
        .filter(F.col("row.trend") > n_lags)
        .filter(get_block_id(F.col("row.trend"), _LAG_BLOCK_HOURS) == F.col("block"))
        .select(
            *keys, "row.*", F.slice("values", F.col("index") + 2, n_lags).alias("lags")
        )
        .select(*keys, "ts", value_col, *CALENDAR_FEATURES, "lags", "is_train")
    )


def scale_features(features_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the feature columns of :func:`build_feature_table` with a scaled ``features`` array.

    Features are min-max scaled to the training range. Holdout values are not clipped, a feature
    that is constant in training is 0 throughout, and series without training rows are dropped.
    """
    unscaled = features_df.withColumn(
        "features", F.concat(F.array(*CALENDAR_FEATURES), "lags")
    )
    feature_range = F.max("value") - F.min("value")
    bounds = (
        unscaled.filter("is_train")
        .select(*keys, F.posexplode("features").alias("index", "value"))
        .groupBy(*keys, "index")
        .agg(
            F.min("value").alias("_low"),
            F.when(feature_range > 0, feature_range)
            .otherwise(math.inf)
            .alias("_spread"),
        )
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "_low", "_spread"))).alias(
                "by_index"
            )
        )
        .select(*keys, "by_index._low", "by_index._spread")
    )
    shifted = F.zip_with("features", "_low", lambda x, x_min: x - x_min)
    scaled = F.zip_with(shifted, "_spread", lambda x, x_range: x / x_range + 0.0)
    return (
        unscaled.join(bounds.hint("shuffle_hash"), list(keys))
        .withColumn("features", scaled)
        .drop(*CALENDAR_FEATURES, "lags", "_low", "_spread")
    )

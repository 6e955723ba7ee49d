"""Baseline models in pure Spark SQL: naive forecasts, moving averages and a single-lag lasso."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.forecasting.spec import DEFAULT_TEST_SHARE, MIN_TRAINING_HOURS
from gridcast.functions.numbers import or_zero, root_mean_square
from gridcast.operators import time_ordered_window, unbounded_frame
from gridcast.operators.ordering import holdout_with_history, series_holdout
from gridcast.operators.reshape import unpivot_measures

DAY = 24
WEEK = 7 * DAY
BASELINES = ("last_hour", "last_day", "last_week", "day_mean", "same_hour_mean")


def evaluate_baselines(
    panel: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    test_share: float = DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Compute the holdout ``rmse`` of five baselines for each series without nulls.

    Each baseline is evaluated only on hours for which its full lookback window is available.
    """
    series_window = time_ordered_window(keys)
    null_flags = {
        f"_{column}_has_nulls": F.bool_or(F.col(column).isNull()).over(
            unbounded_frame(series_window)
        )
        for column in measures.values()
    }
    holdout_df = holdout_with_history(
        panel.withColumns(null_flags), keys, WEEK, test_share
    )

    def build_forecast_columns(column: str) -> dict[str, Column]:
        daily_lags = [
            F.lag(column, hours).over(series_window)
            for hours in range(DAY, WEEK + 1, DAY)
        ]
        day_total = F.sum(column).over(series_window.rowsBetween(-DAY, -1))
        return {
            "has_nulls": F.col(f"_{column}_has_nulls"),
            "value": F.col(column),
            "last_hour": F.lag(column).over(series_window),
            "last_day": daily_lags[0],
            "last_week": daily_lags[-1],
            "day_mean": F.when(F.col("trend") > DAY, day_total / DAY),
            "same_hour_mean": reduce(operator.add, daily_lags) / len(daily_lags),
        }

    def score_baseline(baseline: str) -> Column:
        error = F.when(~F.col("is_train"), F.col(baseline) - F.col("value"))
        rmse = F.round(root_mean_square(error), 9).alias("rmse")
        return F.struct(
            F.lit(baseline).alias("baseline"), F.count(error).alias("n_hours"), rmse
        )

    fields = {
        measure: build_forecast_columns(column) for measure, column in measures.items()
    }
    return (
        unpivot_measures(holdout_df, [*keys, "is_train"], fields)
        .filter(~F.col("has_nulls"))
        .groupBy(*keys, "measure")
        .agg(F.array(*map(score_baseline, BASELINES)).alias("_scores"))
        .select(*keys, "measure", F.inline("_scores"))
    )


def fit_one_lag(
    panel: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    alpha: float = 1.0,
    test_share: float = DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Fit a lasso on the min-max scaled first lag of each series without nulls; report ``rmse``.

    With one feature, the slope is the soft-thresholded covariance divided by the variance. The
    holdout error follows from the holdout moments, so a single aggregation both fits and scores.
    """
    series_window = time_ordered_window(keys)
    fields = {
        measure: {"value": F.col(column), "previous": F.lag(column).over(series_window)}
        for measure, column in measures.items()
    }
    lagged_df = unpivot_measures(
        series_holdout(panel, keys, test_share), [*keys, "is_train"], fields
    )

    def aggregate_moments(condition: Column) -> Column:
        x = F.when(condition, F.col("previous"))
        y = F.when(x.isNotNull(), F.col("value"))
        aggregates = {
            "n": F.count(x),
            "low": F.min(x),
            "high": F.max(x),
            "mean_x": F.avg(x),
            "mean_y": F.avg(y),
            "var_x": F.var_pop(x),
            "var_y": F.var_pop(y),
            "cov": F.covar_pop(x, y),
        }
        return F.struct(*(agg.alias(name) for name, agg in aggregates.items()))

    train = F.col("train")
    test = F.col("test")
    weight = F.col("weight")
    feature_range = train["high"] - train["low"]
    shrunk_abs_cov = F.abs(train["cov"]) - alpha * feature_range
    thresholded_cov = F.when(
        shrunk_abs_cov > 0, F.signum(train["cov"]) * shrunk_abs_cov
    )
    bias = (
        test["mean_y"] - train["mean_y"] - weight * (test["mean_x"] - train["mean_x"])
    )
    variance = (
        test["var_y"] - 2 * weight * test["cov"] + weight * weight * test["var_x"]
    )
    return (
        lagged_df.groupBy(*keys, "measure")
        .agg(
            (F.count("value") == F.count("*")).alias("_is_complete"),
            aggregate_moments(F.col("is_train")).alias("train"),
            aggregate_moments(~F.col("is_train")).alias("test"),
        )
        .filter(F.col("_is_complete") & (train["n"] >= MIN_TRAINING_HOURS))
        .withColumn("weight", or_zero(F.try_divide(thresholded_cov, train["var_x"])))
        .select(
            *keys,
            "measure",
            train["n"].alias("n_train"),
            (train["mean_y"] - weight * (train["mean_x"] - train["low"])).alias(
                "intercept"
            ),
            (weight * feature_range).alias("slope"),
            F.sqrt(F.greatest(variance, F.lit(0)) + bias * bias).alias("rmse"),
        )
    )

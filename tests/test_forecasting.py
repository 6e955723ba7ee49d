"""Tests for model fitting and the solver on synthetic time series."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from gridcast.forecasting import (
    baselines,
    classifier,
    features,
    fit,
    kernels,
    predict,
    spec,
)
from gridcast.forecasting.selection import compare_estimators, fit_single_series
from gridcast.functions.clock import instant
from gridcast.plans.model_input import select_series
from tests.support import (
    assert_same_rows,
    collect_column_in_time_order,
    make_dataframe,
    hour,
    collect_rows,
)

KEYS = ["zone_id"]
MEASURES = {"load": "load_mw"}


def generate_daily_seasonal_series(n_hours: int, seed: int = 0) -> list[float]:
    noise = np.random.default_rng(seed).normal(0, 15, n_hours)
    return (500 + 200 * np.sin(np.arange(n_hours) * np.pi / 12) + noise).tolist()


def make_panel(spark, series_by_zone: dict[int, list]):
    rows = [
        (zone, hour(i), v)
        for zone, values in series_by_zone.items()
        for i, v in enumerate(values)
    ]
    return make_dataframe(
        spark, "zone_id bigint, ts timestamp_ntz, load_mw double", rows
    )


def test_single_feature_lasso_shrinks_slope():
    x = np.linspace(0, 1, 5)
    moments = kernels.Moments.of(np.column_stack([10 + 40 * x, x]))
    intercept, coefficients, _, _ = kernels.fit(moments, l1=1, l2=0)
    assert (intercept, *coefficients) == pytest.approx((14, 32))


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    n_rows=st.integers(2, 60),
    rank=st.integers(1, 20),
    size=st.sampled_from([0.1, 10, 1e3, 1e6]),
    l2=st.sampled_from([0.0, 0.5]),
)
def test_solution_is_optimal_even_for_collinear_features(seed, n_rows, rank, size, l2):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, rank)) @ rng.normal(size=(rank, 20))
    x[:, 1], x[:, 2], x[:, 3] = x[:, 0], -x[:, 0], 7
    y = size * (x[:, 0] + rng.normal(size=n_rows))
    intercept, beta, objective, gap = kernels.fit(
        kernels.Moments.of(np.c_[y, x]), 1.0, l2
    )

    x_scaled = (x - x.min(axis=0)) * kernels.min_max_scale_factors(
        x.min(axis=0), x.max(axis=0)
    )
    residuals = y - intercept - x_scaled @ beta
    negative_gradient = x_scaled.T @ residuals / n_rows - l2 * beta
    assert np.abs(negative_gradient).max() <= 1 + 1e-5
    assert negative_gradient[beta != 0] == pytest.approx(
        np.sign(beta[beta != 0]), abs=1e-5
    )
    expected_objective = (
        np.mean(residuals**2) / 2 + np.abs(beta).sum() + l2 * (beta @ beta) / 2
    )
    assert objective == pytest.approx(expected_objective, rel=1e-7)
    assert gap <= fit.SOLVER_TOLERANCE * objective


def test_week_and_day_match_iso_week_and_day_of_month():
    epoch_days = np.arange(-400, 60 * 366)
    dates = [datetime(1970, 1, 1) + timedelta(days=int(day)) for day in epoch_days]
    assert kernels.week_and_day(epoch_days).tolist() == [
        [d.isocalendar().week, d.day] for d in dates
    ]


@given(st.integers(93, 2000))
def test_rolling_origin_splits_holdout_into_four_folds(n_rows):
    folds = spec.rolling_origin()(n_rows, 72)
    n_test = n_rows // 5
    fold_numbers = [
        fold.number for fold in folds for _ in range(fold.train_end, fold.test_end)
    ]
    assert fold_numbers == [4 * i // n_test + 1 for i in range(n_test)]
    assert folds[-1].test_end == n_rows


@pytest.mark.parametrize("block_hours", [17, 100])
def test_block_size_does_not_affect_models_or_predictions(spark, block_hours):
    panel_df = make_panel(
        spark,
        {
            1: generate_daily_seasonal_series(700),
            2: generate_daily_seasonal_series(450, seed=1),
        },
    )
    columns = [
        "last_train_ts",
        "objective",
        "coefficients",
        "feature_max",
        "last_values",
    ]
    default_models_df = fit.fit_models(panel_df, KEYS, MEASURES)
    small_block_models_df = fit.fit_models(
        panel_df, KEYS, MEASURES, block_hours=block_hours
    )
    assert_same_rows(
        small_block_models_df.select(*columns), default_models_df.select(*columns), 1e-7
    )
    assert_same_rows(
        predict.predict_one_step(
            default_models_df, panel_df, KEYS, MEASURES, block_hours=block_hours
        ),
        predict.predict_one_step(default_models_df, panel_df, KEYS, MEASURES),
    )


def test_short_or_incomplete_series_are_reported_and_not_fitted(spark):
    values = generate_daily_seasonal_series(120)
    series_by_zone = {
        1: values[:92],
        2: values[:91],
        3: values[:3],
        4: [*values, None],
        5: [float("nan"), *values],
    }
    panel_df = make_panel(spark, series_by_zone | {6: values, 7: values})
    is_gap = F.col("zone_id").isin(6, 7) & (F.col("load_mw") == values[50])
    duplicate_df = panel_df.filter(
        (F.col("zone_id") == 7) & (F.col("load_mw") == values[60])
    )
    models_df = fit.fit_models(
        panel_df.filter(~is_gap).union(duplicate_df), KEYS, MEASURES
    )
    expected_statuses = [fit.FITTED, *[fit.TOO_SHORT] * 2, *[fit.INCOMPLETE] * 4]
    assert_same_rows(
        models_df.select("zone_id", "status"), enumerate(expected_statuses, start=1)
    )


def test_constant_training_values_produce_constant_model(spark):
    panel_df = make_panel(spark, {1: [0.1] * 100 + generate_daily_seasonal_series(25)})
    models_df = fit.fit_models(panel_df, KEYS, MEASURES)
    assert collect_rows(models_df.select("intercept", "coefficients", "objective")) == [
        (0.1, [0] * 77, 0)
    ]
    predictions_df = predict.predict_one_step(models_df, panel_df, KEYS, MEASURES)
    assert collect_rows(predictions_df.select("prediction")) == [(0.1,)] * 25
    assert (
        collect_rows(predict.forecast_ahead(models_df, 3).select("prediction"))
        == [(0.1,)] * 3
    )


def test_prediction_is_null_when_lags_are_missing(spark):
    panel_df = make_panel(
        spark,
        {
            1: generate_daily_seasonal_series(500),
            2: generate_daily_seasonal_series(500),
        },
    )
    models_df = fit.fit_models(panel_df, KEYS, MEASURES)
    incomplete_df = panel_df.filter(
        (F.col("zone_id") == 1) & (F.col("ts") != instant(hour(410)))
    )
    predictions_df = predict.predict_one_step(models_df, incomplete_df, KEYS, MEASURES)
    is_null = [
        value is None
        for value in collect_column_in_time_order(predictions_df, "prediction")
    ]
    assert is_null == [False] * 10 + [True] * 72 + [False] * 17


def test_lags_cross_block_boundaries_but_not_zones(spark):
    panel_df = make_panel(spark, {1: range(2200), 2: range(5000, 5073), 3: range(72)})
    features_df = features.build_feature_table(panel_df, KEYS, "load_mw").select(
        "zone_id", "trend", "lags"
    )
    expected = [(1, n + 1, list(range(n - 1, n - 73, -1))) for n in range(72, 2200)]
    assert_same_rows(features_df, [*expected, (2, 73, list(range(5071, 4999, -1)))])


def test_fit_matches_mllib_on_feature_table(spark):
    panel_df = make_panel(spark, {1: generate_daily_seasonal_series(600)})
    features_df = features.scale_features(
        features.build_feature_table(panel_df, KEYS, "load_mw", 6), KEYS
    )
    train_df = features_df.filter("is_train").select(
        F.col("load_mw").alias("label"), array_to_vector("features").alias("features")
    )
    lasso = LinearRegression(
        regParam=1, elasticNetParam=1, standardization=False, tol=1e-15, maxIter=5000
    ).fit(train_df)

    [model] = fit.fit_models(panel_df, KEYS, MEASURES, n_lags=6).collect()
    assert model.feature_names == [
        *spec.CALENDAR_FEATURES,
        *(f"lag_{n}" for n in range(1, 7)),
    ]
    assert model.coefficients == pytest.approx(list(lasso.coefficients), abs=0.01)
    assert model.intercept == pytest.approx(lasso.intercept, abs=0.01)


def test_single_series_fit_matches_panel_fit(spark):
    panel_df = make_panel(
        spark,
        {
            1: generate_daily_seasonal_series(300),
            2: generate_daily_seasonal_series(300, seed=1),
        },
    )
    single_fit_df = fit_single_series(
        select_series(panel_df, 2, "load"), "value", "ridge"
    )
    panel_fit_df = compare_estimators(panel_df, KEYS, MEASURES, ["ridge"]).filter(
        "zone_id = 2"
    )
    assert_same_rows(
        single_fit_df.select("objective", "rmse"),
        panel_fit_df.select("objective", "rmse"),
    )


def test_holdout_error_is_null_for_short_series(spark):
    panel_df = make_panel(spark, {1: [0.0, 10.0, 30.0], 2: [1.0, 2.0]})
    assert_same_rows(
        baselines.fit_one_lag(panel_df, KEYS, MEASURES), [(1, "load", 2, 12, 16, None)]
    )
    scores_df = baselines.evaluate_baselines(panel_df, KEYS, MEASURES).select(
        "n_hours", "rmse"
    )
    assert collect_rows(scores_df) == [(0, None)] * 10


@pytest.mark.parametrize("arguments", [("forest",), ("lasso", 0), ("elasticnet", 1, 2)])
def test_invalid_estimator_is_rejected(arguments):
    with pytest.raises(ValueError, match="estimator|alpha"):
        spec.Estimator(*arguments)


def classify(spark, values, training_labels, test_labels) -> list:
    splits = ["train"] * len(training_labels) + ["test"] * len(test_labels)
    rows = [(hour(n), *row) for n, row in enumerate(zip(splits, values, strict=True))]
    wide_df = make_dataframe(spark, "ts timestamp_ntz, split string, x double", rows)
    targets = [
        (hour(n + 1), label) for n, label in enumerate(training_labels + test_labels)
    ]
    leaders_df = make_dataframe(spark, "ts timestamp_ntz, target bigint", targets)
    return collect_column_in_time_order(
        classifier.classify_next_leader(wide_df, leaders_df, ["x"]), "predicted"
    )


def test_classifier_predicts_only_training_labels(spark):
    assert classify(spark, [1, 2], [], [3, 4]) == [None, None]
    assert classify(spark, [1, 2, 3], [8, 8], [4]) == [8, 8, 8]


@pytest.mark.parametrize("test_labels", [[0, 0], [5, 3]])
def test_falls_back_to_threshold_rule_when_outlier_degrades_regression(
    spark, test_labels
):
    values = [0, 1] * 20 + [1e9]
    labels = [3, 8] * 20 + [3]
    assert classify(spark, [*values, 0, 1], labels, test_labels) == [3, 8] * 20 + [
        8,
        3,
        8,
    ]

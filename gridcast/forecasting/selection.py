"""Model selection: compare penalties, estimators and retraining schedules in one training pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.forecasting.fit import fit_models, materialize_models
from gridcast.forecasting.predict import (
    evaluate_holdout,
    predict_one_step,
    with_next_hour,
)
from gridcast.forecasting.spec import (
    ESTIMATORS,
    Estimator,
    holdout_then_next_hour,
    rolling_origin,
    validation_split,
)
from gridcast.functions.clock import add_hours, hour_number
from gridcast.operators.grid import Span


def tune_penalty(
    panel: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    alphas: Sequence[float] = (0.1, 1.0, 10.0),
) -> DataFrame:
    """Evaluate each lasso penalty on a validation set and flag the best as ``chosen``.

    The validation set is the end of the training period. The largest penalty breaks ties.
    """
    candidates = [Estimator("lasso", alpha) for alpha in alphas]
    models = materialize_models(
        fit_models(panel, keys, measures, candidates, validation_split())
    )
    with_counts = models.withColumn(
        "n_nonzero", F.size(F.filter("coefficients", lambda c: c != 0))
    )
    metrics = evaluate_holdout(
        with_counts, panel, keys, measures, ["n_train", "objective", "n_nonzero"]
    )
    rank_window = Window.partitionBy(*keys, "measure").orderBy("rmse", F.desc("alpha"))
    return metrics.select(
        *keys,
        "measure",
        "alpha",
        F.col("n_train").alias("n_fit"),
        F.col("n_test").alias("n_validation"),
        "objective",
        "n_nonzero",
        F.col("rmse").alias("validation_rmse"),
        (F.row_number().over(rank_window) == 1).alias("chosen"),
    )


def compare_estimators(
    panel: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    estimator_names: Sequence[str] = ESTIMATORS,
) -> DataFrame:
    """Return the objective and holdout ``rmse`` of each estimator on each series."""
    estimators = [Estimator(name) for name in estimator_names]
    models = materialize_models(fit_models(panel, keys, measures, estimators))
    metrics = evaluate_holdout(models, panel, keys, measures, ["n_train", "objective"])
    return metrics.select(*keys, "measure", "estimator", "n_train", "objective", "rmse")


def rolling_origin_backtest(
    panel: DataFrame, keys: Sequence[str], measures: Mapping[str, str], n_folds: int = 4
) -> DataFrame:
    """Evaluate on ``n_folds`` consecutive folds of the holdout period, refitting before each."""
    models = materialize_models(
        fit_models(panel, keys, measures, split=rolling_origin(n_folds))
    )
    with_start = models.withColumn("test_start", add_hours("last_train_ts", 1))
    metrics = evaluate_holdout(
        with_start, panel, keys, measures, ["test_start", "n_train", "objective"]
    )
    return metrics.select(
        *keys, "measure", "fold", "test_start", "n_train", "n_test", "objective", "rmse"
    )


def fit_single_series(
    series: DataFrame, value_col: str, estimator: str = "lasso"
) -> DataFrame:
    """Fit and evaluate a single hourly series. Its blocks are still distributed across tasks."""
    measures = {value_col: value_col}
    model = materialize_models(fit_models(series, [], measures, [Estimator(estimator)]))
    model_cols = ["intercept", "coefficients", "objective"]
    metrics = evaluate_holdout(model, series, [], measures, ["n_train", *model_cols])
    return metrics.select("n_train", "n_test", *model_cols, "rmse")


def trace_single_series(
    series: DataFrame, value_col: str, estimator: str = "lasso"
) -> DataFrame:
    """Return actuals and predictions for a single hourly series, plus the next-hour forecast.

    ``part`` is ``warmup`` for hours used only as lags, followed by ``train``, ``test`` and
    ``future``. The ``future`` prediction comes from a refit on the full series. Returns no rows
    if no model could be fitted.
    """
    measures = {value_col: value_col}
    is_refit = F.col("fold") == 2
    fits = fit_models(
        series, [], measures, [Estimator(estimator)], holdout_then_next_hour()
    )
    models = materialize_models(fits)
    first_fitted = hour_number("first_ts") + F.col("n_lags")
    last = hour_number("last_test_ts")
    hours = Span(F.when(is_refit, last).otherwise(first_fitted), last)
    model_cols = ["measure", "fold", "last_train_ts", "objective"]
    scored = predict_one_step(
        models, with_next_hour(series, []), [], measures, model_cols, hours=hours
    )
    split_label = F.when(is_refit, "future").when(
        F.col("ts") > F.col("last_train_ts"), "test"
    )
    labeled = scored.select(
        "ts",
        split_label.otherwise("train").alias("part"),
        "actual",
        "prediction",
        "objective",
    )
    train_start = models.filter(~is_refit).agg(F.min(first_fitted)).scalar()
    warmup = series.filter(hour_number("ts") < train_start).select(
        "ts", F.lit("warmup").alias("part"), F.col(value_col).alias("actual")
    )
    return labeled.filter(train_start.isNotNull()).unionByName(
        warmup, allowMissingColumns=True
    )

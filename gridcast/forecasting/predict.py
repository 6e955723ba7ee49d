"""Model inference: one-step-ahead predictions from actuals and recursive multi-step forecasts."""

import operator
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.forecasting import kernels
from gridcast.forecasting.blocks import (
    BLOCK_HOURS,
    get_block_id,
    assign_blocks,
    build_result_schema,
)
from gridcast.forecasting.spec import CALENDAR_FEATURES, DEFAULT_LAGS
from gridcast.functions import ColumnOrName
from gridcast.functions.clock import add_hours, hour_number, hour_start
from gridcast.functions.numbers import root_mean_square
from gridcast.functions.seasons import seasonal_fourier
from gridcast.operators.grid import Span
from gridcast.operators.reshape import append

# Columns that uniquely identify a model within a panel key.
MODEL_KEYS = ("measure", "fold", "estimator", "alpha")


def _model_params_struct() -> Column:
    return F.struct(
        hour_number("first_ts").alias("first_hour"),
        "_first",
        "_last",
        "week_period",
        "day_period",
        "intercept",
        "coefficients",
        "feature_min",
        "feature_max",
    )


def _linear_terms(model: dict, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the predictions for ``hours`` with all lags at 0, and the weights of unscaled lags."""
    scale = kernels.min_max_scale_factors(model["feature_min"], model["feature_max"])
    weights = scale * model["coefficients"]
    periods = model["week_period"], model["day_period"]
    calendar = kernels.calendar_features(hours, model["first_hour"], periods)
    calendar_weights, lag_weights = np.split(weights, [len(CALENDAR_FEATURES)])
    offset = model["intercept"] - weights @ model["feature_min"]
    return offset + calendar @ calendar_weights, lag_weights


def holdout_span() -> Span:
    """Return the range of holdout hours as expressions over a model row."""
    last = hour_number("last_test_ts")
    return Span(
        F.greatest(hour_number("last_train_ts"), last - F.col("n_test")) + 1, last
    )


def with_next_hour(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append a null-valued row to each series so that the next hour can be predicted."""
    next_hours = panel.groupBy(*keys).agg(add_hours(F.max("ts"), 1).alias("ts"))
    return append(panel, next_hours.filter(F.col("ts").isNotNull()))


def predict_one_step(
    models: DataFrame,
    panel: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    passthrough_cols: Sequence[str] = ("measure",),
    n_lags: int = DEFAULT_LAGS,
    block_hours: int = BLOCK_HOURS,
    hours: Span | None = None,
) -> DataFrame:
    """Predict the rows of ``panel`` within each model's ``hours`` (default: the holdout period).

    Returns ``keys``, the model columns in ``passthrough_cols``, ``ts``, ``actual``, ``previous``
    (the prior hour's value) and ``prediction``. Lags use actual values, and the prediction is null
    if any lag is missing. No model may use more than ``n_lags`` lags. Models are cogrouped with
    their blocks through a shuffle, so neither side is broadcast.
    """
    span = hours or holdout_span()
    first, last = F.col("_first"), F.col("_last")
    block_ids = F.sequence(
        get_block_id(first, block_hours), get_block_id(last, block_hours)
    )
    models_by_block = (
        models.withColumns({"_first": span.first, "_last": span.last})
        .filter(first <= last)
        .select(
            *keys,
            *passthrough_cols,
            _model_params_struct().alias("_model"),
            F.explode(block_ids).alias("block"),
        )
    )
    hourly = panel.select(*keys, hour_number("ts").alias("hour"), *measures.values())
    array_cols = ("hour", "actual", "previous", "prediction")
    schema, arrow_schema = build_result_schema(
        models_by_block,
        [*keys, *passthrough_cols],
        "hour array<bigint>, actual array<double>, previous array<double>, "
        "prediction array<double>",
    )

    def score_block(block_models: pa.Table, block: pa.Table) -> pa.Table:
        hours = block["hour"].to_numpy()
        rows = block_models.to_pylist()
        for row in rows:
            model = row["_model"]
            start = row["block"] * block_hours
            values = np.full(n_lags + block_hours, np.nan)
            values[hours - start + n_lags] = block[measures[row["measure"]]].to_numpy()
            target_hours = hours[
                (hours >= max(start, model["_first"])) & (hours <= model["_last"])
            ]
            lags = kernels.build_lag_matrix(values, n_lags)[target_hours - start]
            base, weights = _linear_terms(model, target_hours)
            row.update(hour=target_hours, actual=lags[:, 0], previous=lags[:, 1])
            row["prediction"] = base + lags[:, 1 : 1 + len(weights)] @ weights
        return pa.Table.from_pylist(rows, arrow_schema)

    blocks = assign_blocks(hourly, n_lags, block_hours).groupBy(*keys, "block")
    scored = (
        models_by_block.groupBy(*keys, "block")
        .cogroup(blocks)
        .applyInArrow(score_block, schema)
    )
    return scored.select(
        *keys, *passthrough_cols, F.inline(F.arrays_zip(*array_cols))
    ).select(
        *keys,
        *passthrough_cols,
        hour_start("hour").alias("ts"),
        *(F.nanvl(name, F.lit(None)).alias(name) for name in array_cols[1:]),
    )


def evaluate_holdout(
    models: DataFrame,
    panel: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    passthrough_cols: Sequence[str] = (),
    n_lags: int = DEFAULT_LAGS,
) -> DataFrame:
    """Return ``n_test``, ``rmse`` and ``naive_rmse`` (previous-hour baseline) for each model."""
    model_cols = [*MODEL_KEYS, *passthrough_cols]
    return (
        predict_one_step(models, panel, keys, measures, model_cols, n_lags)
        .groupBy(*keys, *model_cols)
        .agg(
            F.count("*").alias("n_test"),
            root_mean_square(F.col("prediction") - F.col("actual")).alias("rmse"),
            root_mean_square(F.col("previous") - F.col("actual")).alias("naive_rmse"),
        )
    )


def forecast_ahead(models: DataFrame, n_steps: int) -> DataFrame:
    """Add ``step``, ``ts`` and ``prediction`` for the ``n_steps`` hours after each training period.

    The forecast is recursive: the first step uses the last training values as lags, and each
    prediction becomes a lag for the next step.
    """
    if n_steps < 1:
        raise ValueError(f"A forecast needs at least one step, not {n_steps}")

    def prepend_prediction(lags: Column, step: Column) -> Column:
        return F.concat(
            F.array(prediction_expr(add_hours("last_train_ts", step), lags)), lags
        )

    newest_first = F.aggregate(
        F.sequence(F.lit(1), F.lit(n_steps)), "last_values", prepend_prediction
    )
    predictions = F.reverse(F.slice(newest_first, 1, n_steps))
    return (
        models.select("*", F.posexplode_outer(predictions).alias("step", "prediction"))
        .withColumn("step", F.col("step") + 1)
        .withColumn("ts", add_hours("last_train_ts", F.col("step")))
    )


def prediction_expr(ts: ColumnOrName, lags: ColumnOrName) -> Column:
    """Build the prediction expression for ``ts`` from a model row and its ``lags`` (newest first).

    Use this to score non-contiguous hours without leaving the JVM. Null if any lag is missing.
    """
    trend = hour_number(ts) - hour_number("first_ts") + 1
    seasonal_features = seasonal_fourier(ts, F.col("week_period"), F.col("day_period"))
    features = F.concat(F.array(trend, *seasonal_features.values()), lags)
    shifted = F.zip_with(
        F.slice(features, 1, F.size("feature_min")), "feature_min", operator.sub
    )

    def weighted_term(value: Column, index: Column) -> Column:
        feature_range = F.get("feature_max", index) - F.get("feature_min", index)
        return value * F.when(
            feature_range > 0, F.get("coefficients", index) / feature_range
        ).otherwise(0.0)

    return F.aggregate(
        F.transform(shifted, weighted_term), F.col("intercept"), operator.add
    )

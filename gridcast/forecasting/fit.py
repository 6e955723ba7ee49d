"""Fit one model per series in two grouped stages, without holding a whole series in memory.

Each block of a series is reduced to the moments of its training rows. The moments are then merged
per series and passed to the solver. The merge is exact, so results do not depend on block size.
"""

import logging
import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridcast.forecasting import kernels
from gridcast.forecasting.blocks import BLOCK_HOURS, assign_blocks, build_result_schema
from gridcast.forecasting.spec import (
    DEFAULT_LAGS,
    MIN_TRAINING_HOURS,
    Estimator,
    Split,
    feature_names,
    holdout,
)
from gridcast.functions.clock import hour_number, hour_start
from gridcast.operators import time_ordered_window, unbounded_frame
from gridcast.workspace import materialize

log = logging.getLogger(__name__)

# Maximum relative duality gap for a fit to get the ``fitted`` status.
SOLVER_TOLERANCE = 1e-6

FITTED = "fitted"
INEXACT = "inexact"
INCOMPLETE = "skipped_incomplete"
TOO_SHORT = "skipped_too_short"

_SERIES_FIELDS = (
    "measure string, fold int, first_hour bigint, week_period int, day_period int, "
    "n_train bigint, n_test bigint, last_test_hour bigint"
)
_BLOCK_FIELDS = (
    f"{_SERIES_FIELDS}, block bigint, is_complete boolean, moments array<double>, "
    "last_values array<double>"
)
_FIT_FIELDS = (
    f"{_SERIES_FIELDS}, estimator string, alpha double, status string, intercept double, "
    "coefficients array<double>, feature_min array<double>, feature_max array<double>, "
    "objective double, duality_gap double, last_values array<double>"
)


def fit_models(
    panel: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    estimators: Sequence[Estimator] = (Estimator(),),
    split: Split | None = None,
    n_lags: int = DEFAULT_LAGS,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Fit every estimator to every fold of every series; by default a lasso with a 20% holdout.

    ``panel`` has one row per ``keys`` and hour ``ts``; ``measures`` maps measure names to columns.
    The features are a trend, week and day Fourier terms and ``n_lags`` lags, min-max scaled to the
    training range. A series that has nulls, gaps or duplicate hours, or is too short, is skipped
    with the reason recorded in ``status``; :func:`filter_usable_models` drops those rows.
    """
    if n_lags < 1:
        raise ValueError(f"A model needs at least one lag, not {n_lags}")
    blocks = assign_blocks(
        _with_series_bounds(panel, keys, measures), n_lags, block_hours
    )
    moments = _aggregate_block_moments(
        blocks, keys, measures, split or holdout(), n_lags
    )
    fits = _solve_series(moments, keys, estimators, n_lags)
    return fits.withColumns(
        {
            "first_ts": hour_start("first_hour"),
            "last_train_ts": hour_start(
                F.col("first_hour") + n_lags + F.col("n_train") - 1
            ),
            "last_test_ts": hour_start("last_test_hour"),
            "n_lags": F.lit(n_lags),
            "feature_names": F.split(F.lit(",".join(feature_names(n_lags))), ","),
        }
    ).drop("first_hour", "last_test_hour")


def filter_usable_models(fits: DataFrame) -> DataFrame:
    """Filter the output of :func:`fit_models` to rows that contain a model."""
    return fits.filter(F.col("status").isin(FITTED, INEXACT))


def materialize_models(fits: DataFrame) -> DataFrame:
    """Materialize and return the usable models, warning if any missed the solver tolerance."""
    observation = Observation()
    observed_df = filter_usable_models(fits).observe(
        observation, F.count_if(F.col("status") == INEXACT).alias("n")
    )
    models = materialize(observed_df, "models")
    if n_inexact := observation.get["n"]:
        log.warning(
            "%d fits are not proven within %g of their minimum",
            n_inexact,
            SOLVER_TOLERANCE,
        )
    return models


def _with_series_bounds(
    panel: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Add an ``extent`` struct with each series' hour range, row count and seasonal periods."""
    aggregates = {
        "first_hour": F.min("hour"),
        "last_hour": F.max("hour"),
        "n_rows": F.count("*"),
        "week_period": F.max(F.weekofyear("ts")),
        "day_period": F.max(F.dayofmonth("ts")),
    }
    hourly_df = panel.filter(F.col("ts").isNotNull()).withColumn(
        "hour", hour_number("ts")
    )
    if keys:
        series_window = unbounded_frame(time_ordered_window(keys, "hour"))
        bounds = F.struct(
            *(agg.over(series_window).alias(name) for name, agg in aggregates.items())
        )
    else:
        bounds = hourly_df.agg(
            F.struct(*(agg.alias(name) for name, agg in aggregates.items()))
        ).scalar()
    return hourly_df.select(*keys, "hour", *measures.values(), bounds.alias("extent"))


def _aggregate_block_moments(
    blocks: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    split: Split,
    n_lags: int,
) -> DataFrame:
    schema, arrow_schema = build_result_schema(blocks, keys, _BLOCK_FIELDS)

    def summarise_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("hour")
        first_row = block.slice(0, 1).to_pylist()[0]
        bounds = first_row["extent"]
        hours = block["hour"].to_numpy()
        n_hours = bounds["last_hour"] - bounds["first_hour"] + 1
        is_contiguous = bounds["n_rows"] == n_hours and bool(
            (np.diff(hours) == 1).all()
        )
        periods = bounds["week_period"], bounds["day_period"]
        calendar = kernels.calendar_features(
            hours[n_lags:], bounds["first_hour"], periods
        )

        # Cached because most of a zone's production types are all zeros and share the same moments.
        @cache
        def compute_packed_moments(history: bytes) -> np.ndarray:
            return kernels.compute_block_moments(
                np.frombuffer(history), calendar, n_lags
            ).pack()

        rows = []
        for measure, column in measures.items():
            values = block[column].to_numpy().astype(float)
            is_complete = is_contiguous and bool(np.isfinite(values).all())
            for fold in split(n_hours, n_lags):
                row = first_row | bounds
                row.update(measure=measure, fold=fold.number, is_complete=is_complete)
                row["n_train"] = max(fold.train_end - n_lags, 0)
                row["n_test"] = fold.test_end - fold.train_end
                row["last_test_hour"] = bounds["first_hour"] + fold.test_end - 1
                history = values[hours < bounds["first_hour"] + fold.train_end]
                if is_complete and len(history) > n_lags:
                    row["moments"] = compute_packed_moments(history.tobytes())
                    row["last_values"] = history[: -n_lags - 1 : -1].tolist()
                rows.append(row)
        return pa.Table.from_pylist(rows, arrow_schema)

    return blocks.groupBy(*keys, "block").applyInArrow(summarise_block, schema)


def _solve_series(
    moments: DataFrame,
    keys: Sequence[str],
    estimators: Sequence[Estimator],
    n_lags: int,
) -> DataFrame:
    schema, arrow_schema = build_result_schema(moments, keys, _FIT_FIELDS)
    n_columns = 1 + len(feature_names(n_lags))

    def solve_group(table: pa.Table) -> pa.Table:
        blocks_by_key = defaultdict(list)
        block_metadata = table.drop_columns("moments").to_pylist()
        for block, packed in zip(block_metadata, table["moments"], strict=True):
            if packed.is_valid:
                block["moments"] = kernels.Moments.unpack(
                    packed.values.to_numpy(), n_columns
                )
            blocks_by_key[block["measure"], block["fold"]].append(block)
        rows = [
            row
            for blocks in blocks_by_key.values()
            for row in _build_fit_rows(blocks, estimators)
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    return moments.groupBy(*keys).applyInArrow(solve_group, schema)


def _build_fit_rows(blocks: list[dict], estimators: Sequence[Estimator]) -> list[dict]:
    """Build one result row per estimator from the block summaries of a single series and fold."""
    rows = [
        blocks[0] | {"estimator": e.name, "alpha": float(e.alpha)} for e in estimators
    ]
    if not all(block["is_complete"] for block in blocks):
        return [row | {"status": INCOMPLETE, "last_values": None} for row in rows]
    if blocks[0]["n_train"] < MIN_TRAINING_HOURS:
        return [row | {"status": TOO_SHORT, "last_values": None} for row in rows]

    train_blocks = sorted(
        (b for b in blocks if "moments" in b), key=operator.itemgetter("block")
    )
    moments = reduce(operator.add, (block["moments"] for block in train_blocks))
    for row, estimator in zip(rows, estimators, strict=True):
        l1, l2, scale = estimator.weights(moments.count)
        intercept, coefficients, objective, duality_gap = kernels.fit(
            moments, l1, l2, estimator.steps_per_feature
        )
        row.update(
            status=FITTED if duality_gap <= SOLVER_TOLERANCE * objective else INEXACT,
            intercept=intercept,
            coefficients=coefficients,
            feature_min=moments.low[1:],
            feature_max=moments.high[1:],
            objective=scale * objective,
            duality_gap=scale * duality_gap,
            last_values=train_blocks[-1]["last_values"],
        )
    return rows

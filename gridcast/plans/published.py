"""Forecasts published by zone operators, used as a benchmark for the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.domain import MEASURES
from gridcast.functions.clock import interval_minutes
from gridcast.functions.numbers import is_finite, root_mean_square
from gridcast.operators.grid import within_range_of
from gridcast.operators.resample import filter_on_hour
from gridcast.operators.reshape import pivot_cells
from gridcast.operators.sketches import quantile_summary
from gridcast.operators.skew import skew_join_unique
from gridcast.plans.masters import actuals

FORECAST_KEYS = ["zone_id", "measure", "ts"]


def aggregate_issues(forecasts: DataFrame) -> DataFrame:
    """Average finite predictions and count ``n_rows`` per zone, measure, hour and issue time."""
    return (
        forecasts.filter(is_finite("prediction"))
        .groupBy(*FORECAST_KEYS, "issued_at")
        .agg(F.avg("prediction").alias("prediction"), F.count("*").alias("n_rows"))
    )


def get_latest_issues(issues: DataFrame) -> DataFrame:
    """Return the latest :func:`aggregate_issues` row for each zone, measure and hour."""
    return issues.groupBy(*FORECAST_KEYS).agg(
        F.max("issued_at").alias("issued_at"),
        *(F.max_by(name, "issued_at").alias(name) for name in ("prediction", "n_rows")),
    )


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Pivot the latest forecasts for load and each green type to the model input schema."""
    filtered = filter_on_hour(forecasts.filter(F.col("measure").isin(*MEASURES)))
    agg_exprs = pivot_cells(
        "measure", "prediction", MEASURES, "last", order="issued_at"
    )
    return aggregate_issues(filtered).groupBy("zone_id", "ts").agg(*agg_exprs)


def _hourly_actuals(
    forecasts: DataFrame, master_load: DataFrame, master_generation: DataFrame
) -> DataFrame:
    """Average actuals per hour, filtering to the forecast range to avoid shuffling older data."""
    readings = actuals(master_load, master_generation).filter(
        within_range_of(forecasts)
    )
    return readings.groupBy(*FORECAST_KEYS).agg(F.avg("quantity").alias("actual"))


def forecast_errors(
    forecasts: DataFrame, master_load: DataFrame, master_generation: DataFrame
) -> DataFrame:
    """Compute RMSE, MAE and bias per zone and measure, using the last issue before each hour."""
    latest_issues = get_latest_issues(
        aggregate_issues(forecasts.filter(F.col("issued_at") < F.col("ts")))
    )
    error = F.col("prediction") - F.col("actual")
    return (
        latest_issues.join(
            _hourly_actuals(forecasts, master_load, master_generation), FORECAST_KEYS
        )
        .groupBy("zone_id", "measure")
        .agg(
            F.count("*").alias("n_hours"),
            root_mean_square(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
        )
    )


def error_bands(
    forecasts: DataFrame, master_load: DataFrame, master_generation: DataFrame
) -> DataFrame:
    """Compute error percentiles across all issues, per measure and lead time in whole hours."""
    hourly_actuals = _hourly_actuals(forecasts, master_load, master_generation)
    errors = skew_join_unique(
        forecasts.filter(is_finite("prediction")), hourly_actuals, FORECAST_KEYS
    ).select(
        "measure",
        F.floor(interval_minutes("issued_at", "ts") / 60).alias("lead_hours"),
        (F.col("prediction") - F.col("actual")).alias("error"),
    )
    return quantile_summary(
        errors, ["measure", "lead_hours"], "error", (10, 50, 90), 0.001
    )

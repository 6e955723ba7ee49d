"""Queries that train, evaluate and apply forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.domain import DEFAULT_PERIOD, LOAD, LOAD_MEASURE, MEASURES, TOLERANCE_MW
from gridcast.forecasting import baselines, classifier, selection
from gridcast.forecasting.fit import (
    fit_models,
    materialize_models,
    filter_usable_models,
)
from gridcast.forecasting.predict import forecast_ahead, evaluate_holdout
from gridcast.forecasting.spec import holdout
from gridcast.jobs import end_to_end, maintain, predict, process, train
from gridcast.plans import surplus
from gridcast.plans.model_input import (
    ZONE,
    load_series,
    model_input,
    select_series,
    total_load,
)
from gridcast.plans.points import point_lines
from gridcast.plans.wide import WIDE_COLUMNS
from gridcast.queries.surplus import observed_surplus_leader
from gridcast.sources.model_store import ModelStore
from gridcast.sources.tables import Tables
from gridcast.workspace import cached, materialize, new_folder, run_concurrently


def _model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_input(*Tables(spark, data_dir).masters_and_zones())


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return materialize(load_series(tables["master_load"], tables["zones"]), "load")


def _train_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    return train.train_models(
        _model_input(spark, data_dir), new_folder(spark, "models")
    )


def _refit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _model_input(spark, data_dir)
    return materialize_models(fit_models(panel, ZONE, MEASURES, split=holdout(0)))


def train_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the stored lasso model for each zone and measure."""
    models = filter_usable_models(_train_model_store(spark, data_dir).fits())
    fit_columns = "intercept", "coefficients", "objective"
    return models.select("zone_id", "measure", "n_train", "n_test", *fit_columns)


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' training status: whether the fit converged, or why it was skipped."""
    fits = _train_model_store(spark, data_dir).fits()
    return fits.select("zone_id", "measure", "status", "first_ts", "n_train", "n_test")


def backtest_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's one-hour-ahead predictions on its holdout set."""
    return predict.backtest(_train_model_store(spark, data_dir)).drop("previous")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's holdout RMSE, the persistence baseline RMSE and the skill score."""
    store = _train_model_store(spark, data_dir)
    metrics = evaluate_holdout(
        filter_usable_models(store.fits()), store.holdout(), ZONE, MEASURES
    )
    naive_rmse = F.col("naive_rmse")
    skill = F.when(naive_rmse >= TOLERANCE_MW, 1 - F.col("rmse") / naive_rmse).alias(
        "skill"
    )
    return metrics.select("zone_id", "measure", "n_test", "rmse", naive_rmse, skill)


def predict_surplus_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training and prediction jobs and return the exported leaders."""
    store = _train_model_store(spark, data_dir)
    output_dir = new_folder(spark, "predictions")
    paths = (
        store.path,
        f"{output_dir}/predictions.json",
        f"{output_dir}/predictions_by_time.json",
    )
    return predict.predict_from_path(
        spark, *paths, *Tables(spark, data_dir).registers()
    )


def predict_new_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming points into the history and predict each new hour with the stored models."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "new-hours")
    history = maintain.get_history_table(spark, f"{output_dir}/history")
    store, _ = run_concurrently(
        spark,
        lambda: _train_model_store(spark, data_dir),
        lambda: maintain.initialize_history(history, *tables.masters()),
    )
    lines = point_lines(tables["generation_points"], tables["load_points"])
    paths = (
        store.path,
        f"{output_dir}/predictions.json",
        f"{output_dir}/predictions_by_time.json",
    )
    return predict.predict_new_hours(
        history, lines, *paths, *tables.registers(), batch_id="landed"
    )


def export_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the test set with country-code headers, and each row's predicted next-hour leader."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "delivery")
    store, wide = run_concurrently(
        spark,
        lambda: _train_model_store(spark, data_dir),
        lambda: process.split_wide_dataset(*tables.masters_and_zones()),
    )
    paths = store.path, f"{output_dir}/test.csv", f"{output_dir}/predictions.json"
    exported = predict.deliver_test_file(wide, *paths, *tables.registers())
    return exported.toDF(*map(str.lower, exported.columns))


def retrain_and_promote_models(
    spark: SparkSession, data_dir: str, n_lags: int = 168, test_fraction: float = 0.1
) -> DataFrame:
    """Compare each stored model with a challenger and report which is selected for serving.

    Challengers use ``n_lags`` hourly lags, one week by default.
    """
    with cached(_model_input(spark, data_dir)) as panel:
        current_store = train.train_models(panel, new_folder(spark, "models"))
        output_dir = new_folder(spark, "retrained")
        return train.retrain_and_promote(
            panel, current_store, output_dir, n_lags, test_fraction
        )


def leader_prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country precision, recall and F1 of the predicted leader on the holdout set."""
    store = _train_model_store(spark, data_dir)
    zones, countries = Tables(spark, data_dir).registers()
    observed = surplus.hourly_leader(
        surplus.zone_surplus(store.holdout()), zones, countries
    )
    predicted = predict.predicted_leaders(store, zones, countries)
    return surplus.leader_scores(observed, predicted, countries)


def documents_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four jobs on the raw responses and return the predicted leaders."""
    tables = Tables(spark, data_dir)
    return end_to_end.documents_to_predictions(
        spark,
        *DEFAULT_PERIOD,
        tables.path("market_documents"),
        end_to_end.Outputs.under(new_folder(spark, "run")),
        tables.path("zones"),
        tables.path("countries"),
    )


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each series' model on its full history and forecast the next hour."""
    forecasts = forecast_ahead(_refit_models(spark, data_dir), 1)
    return forecasts.select(
        "zone_id", "measure", "ts", "n_train", "objective", "prediction"
    )


def recursive_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the next 24 hours of each series, using earlier predictions as lags."""
    forecasts = forecast_ahead(_refit_models(spark, data_dir), 24)
    return forecasts.select("zone_id", "measure", "step", "ts", "prediction")


def next_hour_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by forecast green surplus for the next hour."""
    forecast = surplus.zone_surplus(
        surplus.align_measures(forecast_next_hour(spark, data_dir))
    )
    return surplus.country_ranking(forecast, *Tables(spark, data_dir).registers())


def fit_total_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one lasso model to the total load of all modelled zones and report its holdout error."""
    tables = Tables(spark, data_dir)
    series = materialize(
        total_load(tables["master_load"], tables["zones"]), "total-load"
    )
    return selection.fit_single_series(series, "load_mw")


def forecast_selected_series(
    spark: SparkSession, data_dir: str, zone_id: int = 1001, measure: str = LOAD
) -> DataFrame:
    """Fit one series and return its history, fitted and holdout values, and next-hour forecast."""
    series = select_series(_model_input(spark, data_dir), zone_id, measure)
    return selection.trace_single_series(materialize(series, "series"), "value")


def fit_one_lag_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lag-1 lasso per series as a lightweight fallback and report its holdout error."""
    return baselines.fit_one_lag(_model_input(spark, data_dir), ZONE, MEASURES)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of five simple baselines per series to benchmark the models."""
    return baselines.evaluate_baselines(_model_input(spark, data_dir), ZONE, MEASURES)


def tune_lasso_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each load model's lasso penalty without using its holdout set."""
    load = _load_series(spark, data_dir)
    return selection.tune_penalty(load, ZONE, LOAD_MEASURE).drop("measure")


def compare_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout error of lasso, ridge and elastic net on each load series."""
    load = _load_series(spark, data_dir)
    return selection.compare_estimators(load, ZONE, LOAD_MEASURE).drop("measure")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate retraining by refitting each load model before each of four holdout folds."""
    load = _load_series(spark, data_dir)
    return selection.rolling_origin_backtest(load, ZONE, LOAD_MEASURE).drop("measure")


def classify_next_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-hour leader classifier on the wide training set and predict for all rows."""
    wide, leaders = run_concurrently(
        spark,
        lambda: process.split_wide_dataset(
            *Tables(spark, data_dir).masters_and_zones()
        ),
        lambda: materialize(observed_surplus_leader(spark, data_dir), "leaders"),
    )
    return classifier.classify_next_leader(wide, leaders, WIDE_COLUMNS)

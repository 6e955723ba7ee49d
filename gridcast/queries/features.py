"""Feature tables: rolling aggregates, calendar encodings, lags and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.forecasting import features
from gridcast.functions import seasons
from gridcast.operators import ordering, rolling
from gridcast.operators.resample import mean_by_whole_hour
from gridcast.plans.masters import hourly_load, valid_hourly_readings, filter_typed_rows
from gridcast.plans.model_input import ZONE, load_series
from gridcast.sources.tables import Tables

_SERIES = ["zone_id", "psr_type"]


def rolling_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling sum and mean over the last 24 readings of each generation series."""
    generation = filter_typed_rows(Tables(spark, data_dir)["master_generation"]).filter(
        F.col("ts").isNotNull()
    )
    readings = generation.select("row_id", *_SERIES, "ts", "quantity")
    rolling_stats = rolling.rolling_trailing(
        readings, _SERIES, "quantity", 24, order=["ts", "row_id"]
    )
    return rolling_stats.drop("quantity")


def rolling_same_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and average each zone's load at the same hour over its seven previous reported days."""
    load = hourly_load(Tables(spark, data_dir)["master_load"])
    return rolling.rolling_same_hour(load, ZONE, "load_mw", 7)


def rolling_same_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and average each zone's two previous load readings for the same hour and weekday."""
    load = hourly_load(Tables(spark, data_dir)["master_load"])
    return rolling.rolling_same_hour_weekday(load, ZONE, "load_mw", 2)


def cyclical_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the month, weekday and hour of each load row as sine and cosine features."""
    load = Tables(spark, data_dir)["master_load"]
    return load.select("row_id", "ts").withColumns(seasons.cyclical_calendar("ts"))


def series_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reported generation series chronologically, holding out its last 20%."""
    readings = valid_hourly_readings(
        filter_typed_rows(Tables(spark, data_dir)["master_generation"])
    )
    return ordering.series_holdout(
        mean_by_whole_hour(readings, _SERIES).drop("n_rows"), _SERIES
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trend, seasonality and 72 lag features from each zone's cleaned load."""
    tables = Tables(spark, data_dir)
    load = load_series(tables["master_load"], tables["zones"])
    return features.build_feature_table(load, ZONE, "load_mw")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the load features per zone, using bounds from the training set only."""
    scaled = features.scale_features(forecast_features(spark, data_dir), ZONE)
    return scaled.select("zone_id", "ts", "is_train", "load_mw", "features")

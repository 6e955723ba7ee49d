"""Data quality reports on the completeness and validity of the hourly master tables."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.functions.numbers import finite
from gridcast.jobs.intake import validate_masters
from gridcast.plans import quality
from gridcast.plans.model_input import clean_load
from gridcast.sources.tables import Tables
from gridcast.workspace import new_folder


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone count, row count and time range per type.

    Helps detect outlier timestamps before they inflate the hourly grid.
    """
    return quality.master_extents(*Tables(spark, data_dir).masters())


def screen_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows, negative readings and spikes, and return each with its reason."""
    inputs = Tables(spark, data_dir).masters_and_zones()
    rejected = validate_masters(*inputs, new_folder(spark, "screened"))
    quantity = finite("quantity").alias("quantity")
    return rejected.select(
        "kind", "row_id", "zone_id", "psr_type", "ts", quantity, "reason"
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time bounds of each series and the fraction of the hourly grid it covers."""
    return quality.series_coverage(*Tables(spark, data_dir).masters())


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive missing hours that requires interpolation."""
    return quality.gap_runs(*Tables(spark, data_dir).masters())


def stalled_load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones whose load feed stalled while generation continued, causing a false surplus."""
    return quality.stalled_load_zones(*Tables(spark, data_dir).masters_and_zones())


def imputation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear interpolation with neighbour-mean imputation of each zone's load."""
    tables = Tables(spark, data_dir)
    return quality.imputation_comparison(
        clean_load(tables["master_load"], tables["zones"])
    )


def approx_generation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, median and high generation quantiles per country and production type."""
    tables = Tables(spark, data_dir)
    return quality.generation_quantiles(tables["master_generation"], tables["zones"])


def approx_reporting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting series and series-hours per day, per month and overall."""
    return quality.reporting_series(Tables(spark, data_dir)["master_generation"])

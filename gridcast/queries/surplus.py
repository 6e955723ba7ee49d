"""Reports on green surplus, from observed data and from forecasts published by zone operators."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs.predict import export_leaders
from gridcast.operators.reshape import union_with_labels
from gridcast.plans import published, surplus
from gridcast.plans.model_input import model_input
from gridcast.sources.tables import Tables
from gridcast.sources.target_json import read_target_document
from gridcast.workspace import new_folder


def _observed_surplus(tables: Tables) -> DataFrame:
    return surplus.zone_surplus(model_input(*tables.masters_and_zones()))


def _published_surplus(tables: Tables) -> DataFrame:
    return surplus.zone_surplus(published.current_forecasts(tables["zone_forecasts"]))


def observed_surplus_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the largest observed green surplus in each hour."""
    tables = Tables(spark, data_dir)
    leaders = surplus.hourly_leader(_observed_surplus(tables), *tables.registers())
    return leaders.select(
        "ts", "target", "green_mw", "load_mw", "surplus", "n_countries"
    )


def top_surplus_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three zones with the largest observed green surplus in each hour."""
    tables = Tables(spark, data_dir)
    return surplus.top_zones(_observed_surplus(tables), tables["zones"])


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of hours led by the same country, with its length and the next leader."""
    return surplus.leader_streaks(observed_surplus_leader(spark, data_dir))


def surplus_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when a zone's green generation exceeds load, with the surplus energy."""
    return surplus.surplus_episodes(_observed_surplus(Tables(spark, data_dir)))


def green_definition_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's surplus hours with and without nuclear and waste classified as green."""
    return surplus.green_definition_effect(*Tables(spark, data_dir).masters())


def green_share_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate green energy, load and green share by country and month, with subtotals."""
    tables = Tables(spark, data_dir)
    return surplus.green_share_summary(_observed_surplus(tables), tables["zones"])


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each zone's latest published forecasts by measure, adding green total and surplus."""
    forecasts = Tables(spark, data_dir)["zone_forecasts"]
    return surplus.with_surplus(published.current_forecasts(forecasts))


def forecast_surplus_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the published green surplus to one row per hour and one column per country."""
    tables = Tables(spark, data_dir)
    return surplus.surplus_matrix(_published_surplus(tables), tables["zones"])


def export_target_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leaders from published forecasts to two JSON files and return their entries."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "targets")
    paths = {
        layout: f"{output_dir}/by_{layout}.json" for layout in ("position", "time")
    }
    export_leaders(
        surplus.hourly_leader(_published_surplus(tables), *tables.registers()),
        *paths.values(),
    )
    entries = {
        layout: read_target_document(spark, path) for layout, path in paths.items()
    }
    return union_with_labels("layout", entries)


def published_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per zone and measure for forecasts issued before their target hour."""
    tables = Tables(spark, data_dir)
    return published.forecast_errors(tables["zone_forecasts"], *tables.masters())


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error bands of published forecasts by measure and lead time."""
    tables = Tables(spark, data_dir)
    return published.error_bands(tables["zone_forecasts"], *tables.masters())


def published_leader_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of observed leaders against those from published forecasts."""
    tables = Tables(spark, data_dir)
    forecast_leaders = surplus.hourly_leader(
        _published_surplus(tables), *tables.registers()
    )
    return surplus.leader_confusion(
        observed_surplus_leader(spark, data_dir), forecast_leaders
    )

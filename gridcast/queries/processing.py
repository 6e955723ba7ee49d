"""Queries that regularise, impute and reshape the hourly master tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.domain import GREEN_MEASURES, GREEN_TYPES, MEASURES
from gridcast.functions.clock import Instant, instant
from gridcast.jobs import maintain, process
from gridcast.operators import impute, reshape
from gridcast.operators.grid import HourRange
from gridcast.operators.resample import sum_by_nearest_hour
from gridcast.plans import masters, model_input
from gridcast.sources.tables import Tables
from gridcast.workspace import new_folder


def resample_hour_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum generation by nearest hour so that off-hour readings are included."""
    generation = masters.filter_typed_rows(Tables(spark, data_dir)["master_generation"])
    return sum_by_nearest_hour(generation, ["zone_id", "psr_type"])


def regularize_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every zone's load to a shared dense hourly grid, leaving gaps null."""
    return masters.regular_load(Tables(spark, data_dir)["master_load"])


def densify_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand generation to the full grid of zones, production types and hours."""
    return masters.dense_generation(Tables(spark, data_dir)["master_generation"])


def pivot_reported_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reported generation mix, one column per production type."""
    generation = Tables(spark, data_dir)["master_generation"]
    return process.write_reported_mix(generation, new_folder(spark, "generation-mix"))


def pivot_sources_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot generation by type for every zone and hour, leaving unreported values null."""
    return masters.dense_mix(Tables(spark, data_dir)["master_generation"])


def zero_fill_empty_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the green types that a zone never reports, so that only true gaps are null."""
    mix = masters.dense_mix(Tables(spark, data_dir)["master_generation"], GREEN_TYPES)
    return impute.zero_fill_empty_series(
        mix, ["zone_id"], list(GREEN_MEASURES.values())
    )


def impute_neighbour_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute one-hour load gaps with the mean of the adjacent hours, and longer gaps with 0."""
    return impute.impute_neighbour_mean(
        regularize_load(spark, data_dir), ["zone_id"], "load_mw"
    )


def impute_timestamp_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null timestamps in the load master table with its mean timestamp."""
    load = Tables(spark, data_dir)["master_load"]
    return impute.impute_timestamp_mean(load.select("row_id", "zone_id", "ts"))


def clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return interpolated load for the modelled zones, reporting row counts."""
    tables = Tables(spark, data_dir)
    load = tables["master_load"]
    cleaned = model_input.clean_load(load, tables["zones"])
    return process.write_cleaned(cleaned, new_folder(spark, "clean-load"), load=load)


def clean_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the modelled zones' interpolated green generation, reporting row counts."""
    tables = Tables(spark, data_dir)
    generation = tables["master_generation"]
    path = new_folder(spark, "clean-generation")
    cleaned = model_input.clean_generation(generation, tables["zones"])
    return process.write_cleaned(cleaned, path, generation=generation)


def build_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the model input table, reporting row counts."""
    load, generation, zones = Tables(spark, data_dir).masters_and_zones()
    df = model_input.model_input(load, generation, zones)
    path = new_folder(spark, "model-input")
    return process.write_cleaned(df, path, load=load, generation=generation)


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the model input to long format: one row per zone, hour and measure."""
    df = model_input.model_input(*Tables(spark, data_dir).masters_and_zones())
    return reshape.unpivot_series(df, ["zone_id", "ts"], MEASURES)


def refresh_model_input(
    spark: SparkSession, data_dir: str, last_refresh: Instant = "2022-12-16"
) -> DataFrame:
    """Commit the model input as of ``last_refresh``, apply newer rows and return the changes."""
    load, generation, zones = Tables(spark, data_dir).masters_and_zones()
    table = maintain.get_model_input_table(spark, new_folder(spark, "model-input"))
    in_snapshot = F.col("written_at") < instant(last_refresh)
    initial = model_input.model_input(
        load.filter(in_snapshot), generation.filter(in_snapshot), zones
    )
    table.commit(0, initial)
    batch_id = f"rows since {last_refresh}"
    return maintain.refresh_model_input(
        table, load, generation, zones, last_refresh, batch_id
    )


def build_wide_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide train and test files, split 80/20 chronologically, and return their rows."""
    df = process.split_wide_dataset(*Tables(spark, data_dir).masters_and_zones())
    output_dir = new_folder(spark, "wide")
    return process.write_train_test(
        df, f"{output_dir}/train.csv", f"{output_dir}/test.csv"
    )


def process_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processing job and return the row count of each stage."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "clean")
    inputs = tables.path("master_generation"), tables.path("master_load")
    outputs = (f"{output_dir}/{name}.csv" for name in ("data", "train", "test"))
    return process.process_masters(spark, *inputs, *outputs, tables["zones"])


def process_hour_range(
    spark: SparkSession,
    data_dir: str,
    first: Instant | None = "2022-01-01 00:00",
    last: Instant | None = "2022-12-16 23:00",
) -> DataFrame:
    """Run the processing job for the given hour range and return hourly totals of its outputs."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "clean")
    inputs = tables.path("master_generation"), tables.path("master_load")
    outputs = [f"{output_dir}/{name}.csv" for name in ("data", "train", "test")]
    process.process_masters(
        spark, *inputs, *outputs, tables["zones"], HourRange(first, last)
    )
    return process.hourly_totals(spark, *outputs)

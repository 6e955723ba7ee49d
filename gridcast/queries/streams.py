"""Queries that run each streaming job over all available input and then stop it."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.domain import DEFAULT_PERIOD
from gridcast.jobs.train import train_models
from gridcast.plans.model_input import model_load
from gridcast.plans.points import generation_lines, load_lines, point_lines
from gridcast.sources.tables import Tables
from gridcast.streaming.documents import DocumentIngest
from gridcast.streaming.forecasts import LatestForecasts
from gridcast.streaming.load import LoadInterpolation, ModelScoring
from gridcast.streaming.points import (
    DistinctPoints,
    HourlyMasters,
    ReportingSessions,
    SurplusLeader,
)
from gridcast.workspace import new_folder


def _line_stream(tables: Tables) -> DataFrame:
    return point_lines(tables.stream("generation_points"), tables.stream("load_points"))


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert XML responses into the hourly master tables, with refetches replacing older data."""
    tables = Tables(spark, data_dir)
    job = DocumentIngest(
        new_folder(spark, "document-ingest"), tables["zones"], *DEFAULT_PERIOD
    )
    return job.catch_up(tables.stream("market_documents"))


def stream_hourly_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate point lines into hourly sums, updating an hour when late points arrive."""
    tables = Tables(spark, data_dir)
    job = HourlyMasters(new_folder(spark, "hourly-masters"), tables["zones"])
    return job.catch_up(_line_stream(tables))


def stream_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the generation point stream."""
    tables = Tables(spark, data_dir)
    job = DistinctPoints(new_folder(spark, "distinct-points"), tables["zones"])
    return job.catch_up(generation_lines(tables.stream("generation_points")))


def stream_surplus_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's top country by surplus, ignoring points more than three hours late."""
    tables = Tables(spark, data_dir)
    job = SurplusLeader(new_folder(spark, "surplus-leader"), *tables.registers())
    return job.catch_up(_line_stream(tables))


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each load feed into periods of continuous reporting."""
    tables = Tables(spark, data_dir)
    job = ReportingSessions(new_folder(spark, "reporting-sessions"), tables["zones"])
    return job.catch_up(load_lines(tables.stream("load_points")))


def stream_load_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate load gaps when the next reading arrives, and recompute them on late data."""
    job = LoadInterpolation(spark, new_folder(spark, "load-interpolation"))
    return job.catch_up(Tables(spark, data_dir).stream("master_load"))


def stream_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table of the latest published forecast per zone, measure and hour."""
    job = LatestForecasts(spark, new_folder(spark, "latest-forecasts"))
    return job.catch_up(Tables(spark, data_dir).stream("zone_forecasts"))


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the load models, then forecast the next hour for each incoming load reading."""
    tables = Tables(spark, data_dir)
    model_store = train_models(
        model_load(*tables.masters_and_zones()), new_folder(spark, "models")
    )
    job = ModelScoring(new_folder(spark, "model-scoring"), model_store)
    return job.catch_up(tables.stream("master_load"))

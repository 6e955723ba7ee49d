"""Queries on raw XML responses and point files."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.domain import DEFAULT_PERIOD, GENERATION, LOAD
from gridcast.jobs import ingest, maintain
from gridcast.plans import documents, points
from gridcast.sources.tables import Tables
from gridcast.workspace import new_folder

_POINT_COLUMNS = (
    "doc_id",
    "point_no",
    "zone_id",
    "start_time",
    "end_time",
    "area_id",
    "unit_name",
)


def _document_points(tables: Tables, kind: str) -> DataFrame:
    raw_docs = documents.of_kind(tables["market_documents"], kind)
    return documents.document_points(
        documents.inspect_documents(raw_docs, tables["zones"])
    )


def _point_lines(tables: Tables) -> DataFrame:
    return points.point_lines(tables["generation_points"], tables["load_points"])


def validate_market_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation status, quarantining invalid ones with their bodies."""
    tables = Tables(spark, data_dir)
    quarantine_dir = new_folder(spark, "faulty-documents")
    return ingest.validate_documents(
        tables["market_documents"], tables["zones"], quarantine_dir
    )


def scan_generation_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid generation documents into one typed row per point."""
    generation_points = _document_points(Tables(spark, data_dir), GENERATION)
    return generation_points.select(*_POINT_COLUMNS, "psr_type", "quantity")


def scan_load_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid load documents into one typed row per point."""
    return _document_points(Tables(spark, data_dir), LOAD).select(
        *_POINT_COLUMNS, "quantity"
    )


def land_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all document points as CSV per kind, zone and type, and return a file manifest."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "points")
    return ingest.land_points(tables["market_documents"], tables["zones"], output_dir)


def scan_csv_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, then rebuild the hourly masters from its point files, as after a data fix."""
    tables = Tables(spark, data_dir)
    raw_docs = tables["market_documents"]
    zones = tables["zones"]
    raw = ingest.ingest_documents(
        raw_docs, zones, *DEFAULT_PERIOD, new_folder(spark, "raw")
    )
    rebuilt = ingest.ingest_point_folder(
        raw.points, zones, new_folder(spark, "rebuilt")
    )
    return rebuilt.read_masters()


def ingest_market_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion for the default year and return both resulting hourly master tables."""
    tables = Tables(spark, data_dir)
    raw_docs = tables["market_documents"]
    output_dir = new_folder(spark, "raw")
    return ingest.ingest_documents(
        raw_docs, tables["zones"], *DEFAULT_PERIOD, output_dir
    ).read_masters()


def document_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly values that changed between successive fetches of the same request."""
    tables = Tables(spark, data_dir)
    return ingest.find_revisions(tables["market_documents"], tables["zones"])


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and extra points for each reported period."""
    tables = Tables(spark, data_dir)
    inspected = documents.inspect_documents(tables["market_documents"], tables["zones"])
    return documents.period_completeness(inspected)


def missing_document_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days to backfill for each zone, area and document type."""
    tables = Tables(spark, data_dir)
    return ingest.plan_backfill(tables["market_documents"], tables["zones"])


def parse_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all point files into one typed table."""
    tables = Tables(spark, data_dir)
    return points.accepted_points(_point_lines(tables), tables["zones"])


def quarantine_point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid point lines and return them with their rejection reasons."""
    tables = Tables(spark, data_dir)
    quarantine_dir = new_folder(spark, "rejected-lines")
    rejected = ingest.quarantine_lines(
        _point_lines(tables), tables["zones"], quarantine_dir
    )
    return rejected.select("kind", "line_id", "file_name", "end_time", "reason")


def build_hourly_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the point lines into both hourly master tables and return the written rows."""
    tables = Tables(spark, data_dir)
    raw = ingest.ingest_lines(
        _point_lines(tables), tables["zones"], new_folder(spark, "raw")
    )
    return raw.read_masters()


def upsert_hourly_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the hourly history, upsert the point lines and return each row's merge action."""
    tables = Tables(spark, data_dir)
    history = maintain.get_history_table(spark, new_folder(spark, "history"))
    maintain.initialize_history(
        history, tables["master_load"], tables["master_generation"]
    )
    return maintain.upsert_history(
        history, _point_lines(tables), tables["zones"], batch_id="landed"
    )


def resample_mean_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to mean hourly power, comparable across reporting resolutions."""
    return points.hourly_mean_power(parse_point_files(spark, data_dir))


def interval_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's interval lengths to detect mixed resolutions and reversed intervals."""
    return points.reporting_steps(parse_point_files(spark, data_dir))


def repeated_point_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly sums inflated by duplicate points, alongside the deduplicated sums."""
    return points.overcounted_hours(parse_point_files(spark, data_dir))

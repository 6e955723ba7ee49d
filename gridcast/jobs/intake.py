"""Jobs that import master CSV files from earlier runs and validate their rows."""

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridcast.domain import GENERATION, LOAD
from gridcast.functions.numbers import finite
from gridcast.operators.reshape import union_with_labels
from gridcast.plans.screening import with_rejection_reason
from gridcast.sources.csv_tables import MASTER_SCHEMA, UNREADABLE, read_checked
from gridcast.sources.storage import Storage
from gridcast.sources.tables import write_table
from gridcast.workspace import run_concurrently

log = logging.getLogger(__name__)


def read_indexed_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a master table with its index, if any, as ``row_id`` and an ``UNREADABLE`` count."""
    return read_checked(spark, path, f"row_id bigint, {MASTER_SCHEMA}", index="row_id")


def import_masters(
    spark: SparkSession, generation_folder: str, load_folder: str, output_path: str
) -> DataFrame:
    """Overwrite the table at ``output_path`` with all records from both folders of master files.

    Columns are resolved from each file's own header, and a file with a missing column is rejected
    before anything is written. Empty strings and non-finite quantities become null. The number of
    cells that failed to parse is logged and written to ``_report.json`` in the table directory.
    """
    storage = Storage(spark)
    storage.require_separate(generation_folder, load_folder, output_path)
    folders = {GENERATION: generation_folder, LOAD: load_folder}
    records = {
        kind: read_indexed_master(spark, folder) for kind, folder in folders.items()
    }
    string_cols = {
        name: F.nullif(name, F.lit("")) for name in ("psr_type", "area_id", "unit_name")
    }
    metrics = Observation()
    n_unreadable = F.coalesce(F.sum(UNREADABLE), F.lit(0))
    cleaned = (
        union_with_labels("kind", records)
        .observe(
            metrics,
            F.count("*").alias("records"),
            n_unreadable.alias("unreadable_cells"),
        )
        .withColumns(string_cols | {"quantity": finite("quantity")})
    )
    table = write_table(cleaned.drop(UNREADABLE), output_path)
    level = logging.WARNING if metrics.get["unreadable_cells"] else logging.INFO
    log.log(level, "Imported into %s: %s", output_path, metrics.get)
    storage.write_text(f"{output_path}/_report.json", json.dumps(metrics.get))
    return table


def validate_masters(
    master_load: DataFrame,
    master_generation: DataFrame,
    zones: DataFrame,
    output_path: str,
) -> DataFrame:
    """Split the master tables into valid and invalid rows; return invalid rows with their reason.

    Overwrites these outputs under ``output_path``: ``master_generation.parquet`` and
    ``master_load.parquet`` (valid rows, ready for the processing job), ``faulty.parquet``
    (invalid rows) and ``row_counts.json``.
    """
    spark = zones.sparkSession
    masters = {GENERATION: master_generation, LOAD: master_load}
    validated = with_rejection_reason(union_with_labels("kind", masters), zones)

    def write_valid_rows(kind: str) -> int:
        valid = validated.filter((F.col("kind") == kind) & F.isnull("reason"))
        path = f"{output_path}/master_{kind}.parquet"
        return write_table(valid.select(*masters[kind].columns), path).count()

    invalid, *n_valid = run_concurrently(
        spark,
        partial(
            write_table,
            validated.filter(F.isnotnull("reason")),
            f"{output_path}/faulty.parquet",
        ),
        *(partial(write_valid_rows, kind) for kind in masters),
    )
    counts = {
        kind: {"before": n, "after": n}
        for kind, n in zip(masters, n_valid, strict=True)
    }
    for kind, reason, n_rows in sorted(
        invalid.groupBy("kind", "reason").count().collect()
    ):
        counts[kind] |= {"before": counts[kind]["before"] + n_rows, reason: n_rows}
    log.info("Rows: %s", counts)
    Storage(spark).write_text(f"{output_path}/row_counts.json", json.dumps(counts))
    return invalid

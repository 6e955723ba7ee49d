"""Incremental updates to stored tables. Every step can be safely interrupted and rerun."""

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.domain import GENERATION, LOAD, LOAD_TYPE, MEASURES, SERIES_KEYS
from gridcast.functions.clock import Instant, instant
from gridcast.functions.numbers import differs_beyond_tolerance
from gridcast.jobs.ingest import quarantine_lines
from gridcast.operators.grid import within_range_of
from gridcast.operators.resample import mean_by_whole_hour
from gridcast.operators.reshape import append, unpivot_measures
from gridcast.plans import model_input, points
from gridcast.plans.masters import filter_typed_rows
from gridcast.sources.csv_tables import MODEL_INPUT_SCHEMA
from gridcast.sources.keyed_table import KeyedTable
from gridcast.workspace import materialize, run_concurrently

_HISTORY_SCHEMA = (
    "kind string, zone_id bigint, psr_type string, ts timestamp_ntz, quantity double"
)


def get_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table, which holds one quantity per kind, zone, type and hour."""
    return KeyedTable(spark, path, _HISTORY_SCHEMA, [*SERIES_KEYS, "ts"])


def initialize_history(
    history: KeyedTable, master_load: DataFrame, master_generation: DataFrame
) -> None:
    """Seed the history from both master tables, averaging duplicates. No-op once initialized."""
    rows = append(
        filter_typed_rows(master_generation).withColumn("kind", F.lit(GENERATION)),
        master_load.withColumns({"kind": F.lit(LOAD), "psr_type": F.lit(LOAD_TYPE)}),
    )
    history.commit(0, mean_by_whole_hour(rows, SERIES_KEYS))


def merge_lines(
    history: KeyedTable, lines: DataFrame, zones: DataFrame, batch_id: str | None = None
) -> int:
    """Upsert the hourly sums of point lines into the history, replacing existing sums.

    Rejected lines are written to a ``quarantine`` folder next to the table's data. Returns the
    committed version. A rerun with the same ``batch_id`` reuses that version.
    """
    version = history.next_version(batch_id)
    hourly = points.hourly_sums(points.accepted_points(lines, zones))
    run_concurrently(
        history.spark,
        partial(history.commit, version, hourly, batch_id=batch_id),
        partial(
            quarantine_lines,
            lines,
            zones,
            f"{history.path}/quarantine/version={version}",
        ),
    )
    return version


def upsert_history(
    history: KeyedTable, lines: DataFrame, zones: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Run :func:`merge_lines` and return all rows with an ``action``: inserted, updated or kept."""
    version = merge_lines(history, lines, zones, batch_id)
    existing = history.read(before=version)
    batch = history.changes(version)
    in_range = F.coalesce(within_range_of(batch), F.lit(False))
    candidates = existing.filter(in_range).select(
        *history.keys, F.struct("quantity").alias("_old")
    )
    action = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("quantity").isNotNull(), "updated")
        .otherwise("kept")
    )
    merged = (
        candidates.join(batch, history.keys, "full")
        .withColumns(
            {"action": action, "quantity": F.coalesce("quantity", "_old.quantity")}
        )
        .drop("_old")
    )
    return append(
        merged, existing.filter(~in_range).withColumn("action", F.lit("kept"))
    )


def get_model_input_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the model input table, which supports incremental refresh."""
    return KeyedTable(spark, path, MODEL_INPUT_SCHEMA, ["zone_id", "ts"])


def refresh_model_input(
    table: KeyedTable,
    master_load: DataFrame,
    master_generation: DataFrame,
    zones: DataFrame,
    last_refresh: Instant,
    batch_id: str | None = None,
) -> DataFrame:
    """Incrementally refresh the table with master rows written at or after ``last_refresh``.

    The table must already reflect all other master rows. Only the hours that the new rows can
    affect are recomputed, and only changed rows are written. Returns one row per changed value,
    with ``old_value``, ``new_value`` and ``action``. A rerun with the same ``batch_id`` returns
    the same changes, even if the first run already committed.
    """
    version = table.next_version(batch_id)
    masters = (master_load, master_generation)
    if table.has_finished(version):
        return _get_changed_values(table, version)
    existing = table.read(before=version)
    is_new = F.col("written_at") >= instant(last_refresh)
    settled = materialize(
        model_input.settled_hours(*masters, is_new, existing), "settled-hours"
    )
    updates = materialize(
        model_input.incremental_model_input(*masters, zones, settled), "refilled"
    )

    columns = MEASURES.values()
    joined = _with_previous_values(updates, table, version)
    merged = joined.withColumns(
        {name: F.coalesce(name, f"_old.{name}") for name in columns}
    )
    has_changed = reduce(
        operator.or_,
        (differs_beyond_tolerance(name, f"_old.{name}") for name in columns),
    )
    changed = model_input.zero_fill_absent_types(merged).filter(
        F.col("_old").isNull() | has_changed
    )
    table.commit(version, changed, batch_id=batch_id)
    return _get_changed_values(table, version)


def _with_previous_values(df: DataFrame, table: KeyedTable, version: int) -> DataFrame:
    """Add an ``_old`` struct with each row's values before ``version``; null for new keys."""
    existing = table.read(before=version, matching=df.select(*table.keys))
    old_values = existing.select(
        *table.keys, F.struct(*MEASURES.values()).alias("_old")
    )
    return df.join(old_values, table.keys, "left")


def _get_changed_values(table: KeyedTable, version: int) -> DataFrame:
    action = F.when(F.col("_old").isNull(), "inserted").otherwise("updated")
    changes = _with_previous_values(table.changes(version), table, version).withColumn(
        "action", action
    )
    fields = {
        measure: {"old_value": F.col(f"_old.{column}"), "new_value": F.col(column)}
        for measure, column in MEASURES.items()
    }
    return (
        unpivot_measures(changes, [*table.keys, "action"], fields)
        .filter(
            (F.col("action") == "inserted")
            | differs_beyond_tolerance("old_value", "new_value")
        )
        .select(*table.keys, "measure", "old_value", "new_value", "action")
    )

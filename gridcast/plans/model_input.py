"""Build the model input: gap-filled hourly load and green generation for every modelled zone.

Gaps are filled before the train/test split, so an interpolated value can depend on a later
reading. When ``hours`` is specified, the grid covers exactly that range and rows outside it are
ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.domain import (
    GREEN_MEASURES,
    GREEN_TYPES,
    LOAD,
    MEASURES,
    UNMODELLED_COUNTRIES,
)
from gridcast.functions.clock import hour_number, is_whole_hour
from gridcast.functions.numbers import finite
from gridcast.operators.grid import ALL_HOURS, IS_ADDED, HourRange, Span
from gridcast.operators.impute import interpolate_linear
from gridcast.operators.resample import filter_on_hour
from gridcast.operators.reshape import append, union_with_labels, pivot_cells
from gridcast.operators.skew import (
    fits_broadcast,
    skew_join_unique,
    get_shuffle_partitions,
)
from gridcast.plans.masters import hourly_load, valid_hourly_readings
from gridcast.plans.zones import modelled_zones, with_country

ZONE = ["zone_id"]
_SERIES = ["zone_id", "slot"]

# Encode measures as integer indexes, which are cheaper to hash and sort than their names.
_SLOTS = {measure: slot for slot, measure in enumerate(MEASURES, start=1)}


def _build_zone_grid(
    zones: DataFrame, hours: HourRange = ALL_HOURS, **masters: DataFrame
) -> DataFrame:
    """Return the ``zones`` present in all ``masters``, with the common time range as ``_span``.

    A master's range covers all its on-the-hour rows for these zones, regardless of type or value.
    """
    readings = filter_on_hour(
        union_with_labels("master", masters).filter(hours.holds())
    )
    min_cols = {kind: f"first_{kind}" for kind in masters}
    max_cols = {kind: f"last_{kind}" for kind in masters}
    zone_bounds = (
        readings.groupBy("zone_id")
        .agg(
            *pivot_cells("master", "ts", min_cols, "min"),
            *pivot_cells("master", "ts", max_cols, "max"),
        )
        .join(zones.select("zone_id"), "zone_id")
    )
    first = F.array_max(F.array(*map(F.min, min_cols.values())))
    last = F.array_min(F.array(*map(F.max, max_cols.values())))
    common_span = hours.span(Span(hour_number(first), hour_number(last)))
    span = zone_bounds.agg(
        F.struct(common_span.first.alias("first"), common_span.last.alias("last"))
    )
    # Both uses of zone_bounds need all its columns, which lets Spark scan the master tables once.
    return zone_bounds.dropna().select("zone_id", span.scalar().alias("_span"))


def _interpolate_on_grid(
    hourly: DataFrame,
    keys: Sequence[str],
    value: str,
    grid: DataFrame,
    start: Column | None = None,
) -> DataFrame:
    """Interpolate on the zone grid, partitioning by zone once for all downstream steps.

    Those steps multiply the row count, so the partition count is set explicitly to prevent
    coalescing based on input size.
    """
    by_zone = hourly.repartition(get_shuffle_partitions(hourly), "zone_id")
    joined = by_zone.join(grid.hint("shuffle_hash"), "zone_id")
    flattened = joined.select(*hourly.columns, "_span.first", "_span.last")
    span = Span(
        F.col("first") if start is None else F.greatest("first", start), F.col("last")
    )
    return interpolate_linear(flattened, keys, value, span).drop("first", "last")


def _select_with_slot(df: DataFrame, slot: Column) -> DataFrame:
    return df.select(
        "zone_id", slot.alias("slot"), "ts", finite("quantity").alias("quantity")
    )


def _green_readings(master_generation: DataFrame) -> DataFrame:
    readings = valid_hourly_readings(
        master_generation.filter(F.col("psr_type").isin(*GREEN_TYPES))
    )
    return _select_with_slot(
        readings, F.array_position(F.lit(list(_SLOTS)), F.col("psr_type"))
    )


def _all_readings(master_load: DataFrame, master_generation: DataFrame) -> DataFrame:
    load = _select_with_slot(filter_on_hour(master_load), F.lit(_SLOTS[LOAD]))
    return append(load, _green_readings(master_generation))


def _build_measure_columns(
    readings: DataFrame,
    grid: DataFrame,
    measures: Mapping[str, str],
    start: Column | None = None,
) -> DataFrame:
    """Average duplicates, interpolate the existing series and pivot to one column per measure."""
    group_keys = [name for name in readings.columns if name != "quantity"]
    hourly = readings.groupBy(*group_keys).agg(F.avg("quantity").alias("quantity"))
    aliases = {_SLOTS[measure]: name for measure, name in measures.items()}
    filled = _interpolate_on_grid(hourly, _SERIES, "quantity", grid, start)
    return filled.groupBy("zone_id", "ts").agg(
        *pivot_cells("slot", "quantity", aliases, "max")
    )


def zero_fill_absent_types(df: DataFrame) -> DataFrame:
    """Replace nulls in the green generation columns with 0.

    After interpolation, a column is null only if the zone never reports that type.
    """
    return df.fillna(0.0, list(GREEN_MEASURES.values()))


def clean_load(
    master_load: DataFrame,
    zones: DataFrame,
    excluded_countries: Sequence[str] = UNMODELLED_COUNTRIES,
    hours: HourRange = ALL_HOURS,
) -> DataFrame:
    """Interpolate ``load_mw`` per zone and hour, flagging observed values with ``is_known``.

    A zone with no valid readings stays null.
    """
    grid = _build_zone_grid(
        modelled_zones(zones, excluded_countries), hours, load=master_load
    )
    filled = _interpolate_on_grid(
        hourly_load(master_load.filter(hours.holds())), ZONE, "load_mw", grid
    )
    return filled.withColumn("is_known", ~F.col(IS_ADDED)).drop(IS_ADDED)


def clean_generation(
    master_generation: DataFrame,
    zones: DataFrame,
    excluded_countries: Sequence[str] = UNMODELLED_COUNTRIES,
    hours: HourRange = ALL_HOURS,
) -> DataFrame:
    """Return one interpolated column per green type, with 0 for types a zone never reports."""
    grid = _build_zone_grid(
        modelled_zones(zones, excluded_countries), hours, generation=master_generation
    )
    readings = _green_readings(master_generation.filter(hours.holds()))
    # A placeholder series keeps zones with no green readings on the grid.
    placeholders = grid.select("zone_id", F.lit(_SLOTS[GREEN_TYPES[-1]]).alias("slot"))
    return zero_fill_absent_types(
        _build_measure_columns(append(readings, placeholders), grid, GREEN_MEASURES)
    )


def model_input(
    master_load: DataFrame,
    master_generation: DataFrame,
    zones: DataFrame,
    excluded_countries: Sequence[str] = UNMODELLED_COUNTRIES,
    hours: HourRange = ALL_HOURS,
) -> DataFrame:
    """Build the model input for zone-hours in both :func:`clean_load` and :func:`clean_generation`.

    The master tables are interpolated together to avoid a join between two large tables.
    """
    included_zones = modelled_zones(zones, excluded_countries)
    grid = _build_zone_grid(
        included_zones, hours, load=master_load, generation=master_generation
    )
    readings = _all_readings(master_load, master_generation).filter(hours.holds())
    if fits_broadcast(included_zones):
        readings = readings.join(
            F.broadcast(included_zones.select("zone_id")), "zone_id", "left_semi"
        )
    return zero_fill_absent_types(_build_measure_columns(readings, grid, MEASURES))


def recent_model_input(
    master_load: DataFrame,
    master_generation: DataFrame,
    zones: DataFrame,
    target_zones: DataFrame,
    since: Column,
) -> DataFrame:
    """Return the :func:`model_input` rows for ``target_zones``, starting at the hour ``since``.

    The span is still derived from all zones and earlier readings are still used for interpolation,
    but only the requested grid rows are generated.
    """
    grid = _build_zone_grid(
        modelled_zones(zones), load=master_load, generation=master_generation
    )
    readings = _all_readings(master_load, master_generation)
    zone_ids = target_zones.select(*ZONE)
    if fits_broadcast(zone_ids):
        readings = readings.join(F.broadcast(zone_ids), ZONE, "left_semi")
    target_grid = grid.join(zone_ids.distinct(), ZONE)
    return zero_fill_absent_types(
        _build_measure_columns(readings, target_grid, MEASURES, hour_number(since))
    )


def model_load(
    master_load: DataFrame, master_generation: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute only the ``load_mw`` of :func:`model_input`, without interpolating generation."""
    grid = _build_zone_grid(
        modelled_zones(zones), load=master_load, generation=master_generation
    )
    return _interpolate_on_grid(hourly_load(master_load), ZONE, "load_mw", grid).drop(
        IS_ADDED
    )


def settled_hours(
    master_load: DataFrame,
    master_generation: DataFrame,
    is_new: Column,
    existing: DataFrame,
) -> DataFrame:
    """Compute the ``settled`` watermark for each series of an ``existing`` model input.

    The watermark is the last observed hour before both the earliest new row and the existing
    table's last hour. Interpolation uses only the nearest observations, so new rows cannot change
    values before it.
    """
    new_rows = append(
        *(m.filter(is_new).select("ts") for m in (master_load, master_generation))
    )
    cutoff = F.least(
        new_rows.agg(F.min("ts")).scalar(), existing.agg(F.max("ts")).scalar()
    )
    return (
        _all_readings(master_load, master_generation)
        .filter(F.col("quantity").isNotNull() & (F.col("ts") < cutoff))
        .groupBy(*_SERIES)
        .agg(F.max("ts").alias("settled"))
        .join(existing.select("zone_id").distinct(), "zone_id")
    )


def incremental_model_input(
    master_load: DataFrame,
    master_generation: DataFrame,
    zones: DataFrame,
    watermarks: DataFrame,
) -> DataFrame:
    """Recompute :func:`model_input` from each series' ``settled`` hour; other values are null."""
    grid = _build_zone_grid(
        modelled_zones(zones), load=master_load, generation=master_generation
    )
    readings = skew_join_unique(
        _all_readings(master_load, master_generation), watermarks, _SERIES, how="left"
    )
    recent = readings.filter(
        F.col("settled").isNull() | (F.col("ts") >= F.col("settled"))
    )
    return _build_measure_columns(recent, grid, MEASURES, start=hour_number("settled"))


def load_series(master_load: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the cleaned load for forecasting, excluding zones with no valid readings."""
    return (
        clean_load(master_load, zones)
        .filter(F.col("load_mw").isNotNull())
        .drop("is_known")
    )


def get_measures(df: DataFrame) -> dict[str, str]:
    """Return the measure-to-column mapping for the model input columns present in ``df``."""
    return {measure: name for measure, name in MEASURES.items() if name in df.columns}


def select_series(df: DataFrame, zone_id: int, measure: str) -> DataFrame:
    """Select ``ts`` and ``value`` for one zone and measure from the model input."""
    if measure not in MEASURES:
        raise ValueError(
            f"Unknown measure {measure!r}; choose from {', '.join(MEASURES)}"
        )
    value = F.col(MEASURES[measure]).alias("value")
    return df.filter(F.col("zone_id") == zone_id).select("ts", value)


def total_load(master_load: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum the cleaned load of all modelled zones into one hourly series."""
    return (
        load_series(master_load, zones)
        .groupBy("ts")
        .agg(F.sum("load_mw").alias("load_mw"))
    )


def cleaning_counts(
    master: DataFrame,
    zones: DataFrame,
    excluded_countries: Sequence[str] = UNMODELLED_COUNTRIES,
    hours: HourRange = ALL_HOURS,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Count a master table's rows ``before`` cleaning, ``outside`` the hour range and ``after``.

    Returns a single row, where ``after`` is the number of zones times the number of hours. The
    columns in ``sum_cols`` are summed in the same pass.
    """
    is_in_range = F.coalesce(hours.holds(), F.lit(False))
    valid_hour = F.when(is_in_range & is_whole_hour("ts"), hour_number("ts"))
    flagged = master.withColumns(
        {"before": F.lit(1), "outside": (~is_in_range).cast("int")}
    )
    sums = [F.sum(name).alias(name) for name in ("before", "outside", *sum_cols)]
    per_zone = flagged.groupBy("zone_id").agg(
        *sums, F.min(valid_hour).alias("first"), F.max(valid_hour).alias("last")
    )
    is_included = F.col("country").isNotNull() & F.col("first").isNotNull()
    span = hours.span(
        Span(
            F.min(F.when(is_included, F.col("first"))),
            F.max(F.when(is_included, F.col("last"))),
        )
    )
    return (
        with_country(per_zone, modelled_zones(zones, excluded_countries), "left")
        .agg(*sums, (F.count_if(is_included) * span.n_hours).alias("after"))
        .fillna(0)
    )

"""Views of the hourly master tables, without gap filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.domain import LOAD, PRODUCTION_TYPES
from gridcast.functions.clock import hour_number, hour_start, round_hour
from gridcast.functions.numbers import finite, is_finite
from gridcast.operators.grid import (
    ALL_HOURS,
    HourRange,
    Span,
    densify,
    key_combinations,
    scalar_aggregates,
)
from gridcast.operators.resample import (
    mean_by_whole_hour,
    filter_on_hour,
    sum_by_nearest_hour,
)
from gridcast.operators.reshape import append, pivot_cells
from gridcast.operators.skew import get_shuffle_partitions


def filter_typed_rows(master: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``psr_type``."""
    return master.filter(F.col("psr_type").isNotNull())


def valid_hourly_readings(master: DataFrame) -> DataFrame:
    """Keep on-the-hour readings with a finite ``quantity``."""
    return filter_on_hour(master).filter(is_finite("quantity"))


def hourly_load(master_load: DataFrame) -> DataFrame:
    """Average finite on-the-hour readings into ``load_mw`` per zone and reported hour."""
    hourly = mean_by_whole_hour(master_load, ["zone_id"])
    return hourly.select("zone_id", "ts", F.col("quantity").alias("load_mw"))


def regular_load(master_load: DataFrame, hours: HourRange = ALL_HOURS) -> DataFrame:
    """Sum load by nearest hour on a dense grid shared by all zones; missing hours are null."""
    filtered = master_load.filter(hours.holds())
    hourly = sum_by_nearest_hour(filtered, ["zone_id"])
    load = hourly.select("zone_id", "ts", F.col("quantity").alias("load_mw"))
    bounds = (hour_number(round_hour(agg_fn("ts"))) for agg_fn in (F.min, F.max))
    return densify(
        load, ["zone_id"], hours.span(Span(*scalar_aggregates(filtered, *bounds)))
    )


def dense_generation(
    master_generation: DataFrame, hours: HourRange = ALL_HOURS
) -> DataFrame:
    """Return mean ``quantity`` and ``n_rows`` for every zone, type and hour in ``hours``."""
    keys = ["zone_id", "psr_type"]
    filtered = filter_on_hour(
        filter_typed_rows(master_generation).filter(hours.holds())
    )
    span = hours.span(Span.of(filtered))
    # A placeholder row at the first hour keeps zone/type pairs with no readings on the grid.
    placeholders = key_combinations(filtered, *keys).withColumn(
        "ts", hour_start(span.first)
    )
    readings = filtered.select(
        *keys, "ts", "quantity", F.lit(True).alias("_is_reading")
    )
    hourly = (
        append(readings, placeholders)
        .groupBy(*keys, "ts")
        .agg(
            F.avg(finite("quantity")).alias("quantity"),
            F.count("_is_reading").alias("n_rows"),
        )
    )
    # Set the partition count explicitly, since the grid can be far larger than the input.
    by_series = hourly.repartition(get_shuffle_partitions(hourly), *keys)
    return densify(by_series, keys, span).fillna({"n_rows": 0})


def reported_mix(
    master_generation: DataFrame, types: Sequence[str] = PRODUCTION_TYPES
) -> DataFrame:
    """Pivot mean quantity by production type for the zone-hours that report any of ``types``."""
    readings = valid_hourly_readings(master_generation).filter(
        F.col("psr_type").isin(list(types))
    )
    agg_exprs = pivot_cells(
        "psr_type", "quantity", {code: code.lower() for code in types}
    )
    return readings.groupBy("zone_id", "ts").agg(*agg_exprs)


def dense_mix(
    master_generation: DataFrame, types: Sequence[str] = PRODUCTION_TYPES
) -> DataFrame:
    """Pivot mean quantity by production type for every zone and hour; gaps are null."""
    readings = filter_on_hour(master_generation).withColumn(
        "quantity", finite("quantity")
    )
    agg_exprs = pivot_cells(
        "psr_type", "quantity", {code: code.lower() for code in types}
    )
    return densify(
        readings.groupBy("zone_id", "ts").agg(*agg_exprs),
        ["zone_id"],
        Span.of(readings),
    )


def actuals(master_load: DataFrame, master_generation: DataFrame) -> DataFrame:
    """Union the valid hourly readings of both master tables.

    Returns ``zone_id``, ``measure``, ``ts`` and ``quantity``.
    """
    generation = master_generation.filter(F.col("psr_type") != LOAD)
    combined = append(
        master_load.select("zone_id", F.lit(LOAD).alias("measure"), "ts", "quantity"),
        generation.select(
            "zone_id", F.col("psr_type").alias("measure"), "ts", "quantity"
        ),
    )
    return valid_hourly_readings(combined)

"""Completeness and plausibility checks for the hourly master tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.domain import GENERATION, LOAD
from gridcast.functions.clock import interval_minutes, is_whole_hour
from gridcast.functions.numbers import is_finite, or_zero
from gridcast.functions.text import format_month
from gridcast.operators.grid import Span
from gridcast.operators.impute import impute_neighbour_mean
from gridcast.operators.resample import filter_on_hour
from gridcast.operators.reshape import append, union_with_labels
from gridcast.operators.runs import find_gaps
from gridcast.operators.sketches import quantile_summary
from gridcast.operators.skew import join_lookup
from gridcast.plans.masters import valid_hourly_readings, filter_typed_rows
from gridcast.plans.zones import with_country

SERIES = ["zone_id", "psr_type"]

# A sketch of 2**14 hashes is exact up to that many distinct values, with about 0.8% error beyond.
_SKETCH_BITS = 14


def _report_on_both_masters(
    build_report: Callable[[DataFrame], DataFrame],
    master_load: DataFrame,
    master_generation: DataFrame,
) -> DataFrame:
    masters = {GENERATION: master_generation, LOAD: master_load}
    return union_with_labels(
        "kind",
        {kind: build_report(filter_typed_rows(df)) for kind, df in masters.items()},
    )


def master_extents(master_load: DataFrame, master_generation: DataFrame) -> DataFrame:
    """Return the zone count, row count and time range per master table and type.

    Rows with a null type also extend the hourly grid, so they are reported as a separate group.
    """

    def build_report(master: DataFrame) -> DataFrame:
        series_stats = master.groupBy(*SERIES).agg(
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        return series_stats.groupBy("psr_type").agg(
            F.count("*").alias("n_zones"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )

    reports = {
        GENERATION: build_report(master_generation),
        LOAD: build_report(master_load),
    }
    return union_with_labels("kind", reports)


def series_coverage(master_load: DataFrame, master_generation: DataFrame) -> DataFrame:
    """Return each series' row count, hours with a finite value and coverage of its master's grid."""

    def build_report(master: DataFrame) -> DataFrame:
        ts, n_rows = F.col("ts"), F.col("n_rows")
        hourly_stats = master.groupBy(
            *SERIES, F.when(is_whole_hour(ts), ts).alias("ts")
        ).agg(
            F.count("*").alias("n_rows"),
            F.bool_or(is_finite("quantity")).alias("is_known"),
        )
        known_ts = F.when(F.col("is_known"), ts)
        series_stats = hourly_stats.groupBy(*SERIES).agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(ts.isNull(), n_rows).otherwise(0)).alias("n_off_grid"),
            F.count(known_ts).alias("n_known"),
            F.count(F.when(n_rows > 1, ts)).alias("n_repeated"),
            F.min(known_ts).alias("first_ts"),
            F.max(known_ts).alias("last_ts"),
        )
        grid = Span.of(filter_on_hour(master))
        return series_stats.withColumn(
            "coverage", or_zero(F.col("n_known") / grid.n_hours)
        )

    return _report_on_both_masters(build_report, master_load, master_generation)


def gap_runs(master_load: DataFrame, master_generation: DataFrame) -> DataFrame:
    """Find runs of consecutive hours on each master's grid where a series has no finite value."""

    def build_report(master: DataFrame) -> DataFrame:
        on_hour_rows = filter_on_hour(master)
        return find_gaps(
            on_hour_rows, SERIES, is_finite("quantity"), Span.of(on_hour_rows)
        )

    return _report_on_both_masters(build_report, master_load, master_generation)


def stalled_load_zones(
    master_load: DataFrame,
    master_generation: DataFrame,
    zones: DataFrame,
    max_hours: float = 24,
) -> DataFrame:
    """Find zones whose load data is missing or lags generation by more than ``max_hours``."""
    is_valid = F.col("ts").isNotNull() & is_finite("quantity")
    readings = append(
        master_generation.filter(is_valid).select(
            "zone_id", F.col("ts").alias("last_generation")
        ),
        master_load.filter(is_valid).select("zone_id", F.col("ts").alias("last_load")),
    )
    stalled = (
        readings.groupBy("zone_id")
        .agg(*(F.max(name).alias(name) for name in ("last_generation", "last_load")))
        .withColumn(
            "hours_behind", interval_minutes("last_load", "last_generation") / 60
        )
        .filter(F.col("last_generation").isNotNull())
        .filter(F.col("last_load").isNull() | (F.col("hours_behind") > max_hours))
    )
    return with_country(stalled, zones, "left").select(
        "zone_id", "country", *stalled.columns[1:]
    )


def imputation_comparison(clean_load: DataFrame) -> DataFrame:
    """Compare linear interpolation with neighbour-mean imputation of missing load per zone."""
    comparison = clean_load.filter(F.col("load_mw").isNotNull()).withColumn(
        "neighbour_mw", F.when(F.col("is_known"), F.col("load_mw"))
    )
    is_missing = ~F.col("is_known")
    origin = F.col("origin")
    difference = F.abs(F.col("load_mw") - F.col("neighbour_mw"))
    return (
        impute_neighbour_mean(comparison, ["zone_id"], "neighbour_mw")
        .groupBy("zone_id")
        .agg(
            F.count_if(is_missing).alias("n_missing"),
            F.count_if(origin == "neighbours").alias("n_isolated"),
            or_zero(F.sum(F.when(is_missing, F.col("load_mw")))).alias("linear_total"),
            or_zero(F.sum(F.when(is_missing, F.col("neighbour_mw")))).alias(
                "neighbour_total"
            ),
            F.max(F.when(origin == "zero", difference)).alias("max_difference"),
        )
    )


def generation_quantiles(master_generation: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 of generation per country and type, within 0.05% rank error."""
    readings = filter_typed_rows(master_generation).filter(is_finite("quantity"))
    joined = join_lookup(
        readings, zones.select("zone_id", "country"), ["zone_id"], spread_by="row_id"
    )
    matched = joined.filter(F.col("country").isNotNull())
    return quantile_summary(
        matched, ["country", "psr_type"], "quantity", (5, 50, 95), 0.0005
    )


def reporting_series(master_generation: DataFrame) -> DataFrame:
    """Estimate distinct counts of series and series-hours per day, per month and overall.

    Daily sketches are built once and merged for the longer periods. Theta sketches retain the
    smallest hashes, so the estimates are unaffected by row order or duplicates.
    """
    key_hashes = {
        "n_series": F.xxhash64(*SERIES),
        "n_series_hours": F.xxhash64(*SERIES, "ts"),
    }
    daily_sketches = (
        valid_hourly_readings(filter_typed_rows(master_generation))
        .groupBy(F.col("ts").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.theta_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in key_hashes.items()
            ),
        )
    )
    periods = F.array(F.col("day").cast("string"), format_month("day"), F.lit("all"))
    merged_sketches = {
        name: F.theta_union_agg(name, _SKETCH_BITS) for name in key_hashes
    }
    return (
        daily_sketches.withColumn("span", F.explode(periods))
        .groupBy("span")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.theta_sketch_estimate(sketch).alias(name)
                for name, sketch in merged_sketches.items()
            ),
        )
    )

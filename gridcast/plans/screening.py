"""Validation rules that flag master table rows that would distort model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.domain import GENERATION, LOAD_TYPE, PRODUCTION_TYPES
from gridcast.functions.clock import add_hours, is_whole_hour
from gridcast.functions.numbers import finite
from gridcast.operators import time_ordered_window
from gridcast.operators.skew import fits_broadcast, skew_join_unique, join_lookup
from gridcast.workspace import materialize

SPIKE_FACTOR = 5

_SERIES = ["kind", "zone_id", "_type"]


def with_rejection_reason(
    df: DataFrame, zones: DataFrame, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Add a ``reason`` column with each master row's first failed check, or null if it is valid.

    The input must have a ``kind`` column. The checks, in order, are ``no_time``, ``off_hour``,
    ``unknown_zone``, ``bad_type`` (generation only), ``no_quantity`` (not finite), ``negative``
    and ``spike``. A spike exceeds ``spike_factor`` times the series' median in both adjacent
    hours. The medians use only rows that pass the other checks, and both must be positive.
    Duplicate keys are allowed.
    """
    zone_lookup = zones.select("zone_id", F.lit(True).alias("_is_registered"))
    is_generation = F.col("kind") == GENERATION
    quantity = finite("quantity")
    has_known_type = F.coalesce(F.col("psr_type").isin(*PRODUCTION_TYPES), F.lit(False))
    reason = (
        F.when(F.isnull("ts"), "no_time")
        .when(~is_whole_hour("ts"), "off_hour")
        .when(F.isnull("_is_registered"), "unknown_zone")
        .when(is_generation & ~has_known_type, "bad_type")
        .when(quantity.isNull(), "no_quantity")
        .when(quantity < 0, "negative")
    )
    series_type = F.when(is_generation, F.col("psr_type")).otherwise(LOAD_TYPE)
    validated = join_lookup(df, zone_lookup, ["zone_id"], spread_by="ts").withColumns(
        {"reason": reason, "_type": series_type}
    )
    limits = materialize(
        _find_exceeded_limits(validated.filter("reason IS NULL"), spike_factor),
        "spikes",
    )
    if fits_broadcast(limits):
        with_limits = validated.join(F.broadcast(limits), [*_SERIES, "ts"], "left")
    else:
        with_limits = skew_join_unique(validated, limits, [*_SERIES, "ts"], how="left")
    spike_reason = F.when(quantity > F.col("_limit"), "spike")
    return with_limits.select(
        *df.columns, F.coalesce("reason", spike_reason).alias("reason")
    )


def _find_exceeded_limits(valid_rows: DataFrame, spike_factor: float) -> DataFrame:
    """Return the spike threshold ``_limit`` for the few series-hours where a row exceeds it."""
    window = time_ordered_window(_SERIES)

    def median_at(offset: int) -> Column:
        is_adjacent = F.lead("ts", offset).over(window) == add_hours("ts", offset)
        return F.when(is_adjacent, F.lead("level", offset).over(window))

    return (
        valid_rows.groupBy(*_SERIES, "ts")
        .agg(F.median("quantity").alias("level"), F.max("quantity").alias("peak"))
        .withColumns({"before": median_at(-1), "after": median_at(1)})
        .withColumn("_limit", spike_factor * F.greatest("before", "after"))
        .filter("before > 0 AND after > 0 AND peak > _limit")
        .select(*_SERIES, "ts", "_limit")
    )

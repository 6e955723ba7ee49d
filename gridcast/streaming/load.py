"""Streaming jobs for hourly load readings that use the load master schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.domain import LOAD
from gridcast.forecasting.fit import filter_usable_models
from gridcast.forecasting.predict import prediction_expr
from gridcast.functions.clock import add_hours, hour_number, hour_start
from gridcast.operators import time_ordered_window, unbounded_frame
from gridcast.operators.grid import IS_ADDED, Span, forward_fill
from gridcast.operators.impute import interpolate_linear
from gridcast.operators.reshape import append
from gridcast.plans.masters import valid_hourly_readings
from gridcast.plans.model_input import ZONE
from gridcast.sources.model_store import ModelStore
from gridcast.streaming.job import StreamJob

# Nearly all gaps are shorter than this. A late reading inside a longer gap requires a wider scan.
TYPICAL_GAP_HOURS = 24


class _KnownHoursJob(StreamJob):
    """Base for jobs that track the running mean load per observed hour and process its changes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.known = self.table(
            "known_hours",
            "zone_id bigint, ts timestamp_ntz, total double, n_values bigint",
            ["zone_id", "ts"],
        )
        self.extents = self.table(
            "extents",
            "zone_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz",
            ["zone_id"],
            time=None,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        agg_inputs = {"total": F.col("quantity"), "n_values": F.lit(1)}
        return (
            valid_hourly_readings(stream)
            .withColumns(agg_inputs)
            .select(*self.known.columns)
        )

    def _absorb(
        self, batch_df: DataFrame, version: int, margin_hours: int
    ) -> DataFrame:
        """Merge a batch; return the observed hours around it with ``load_mw`` and ``is_changed``.

        For each zone, the result spans at least from the last observation more than
        ``margin_hours`` before its first change to the first observation more than
        ``margin_hours`` after its last change.
        """
        self.known.accumulate(version, batch_df)
        hours = self.known.changes(version).withColumn("is_changed", F.lit(True))
        batch_extents = hours.withColumns(
            {"first_ts": F.col("ts"), "last_ts": F.col("ts")}
        )
        self.extents.merge(version, _merge_extents(batch_extents), _merge_extents)
        if version > 0:
            existing = self._stored_around(hours, version, margin_hours)
            unchanged = existing.join(hours, self.known.keys, "left_anti")
            hours = append(hours, unchanged.withColumn("is_changed", F.lit(False)))
        mean_load = (F.col("total") / F.col("n_values")).alias("load_mw")
        return hours.select("zone_id", "ts", mean_load, "is_changed")

    def _stored_around(
        self, changes: DataFrame, version: int, margin_hours: int
    ) -> DataFrame:
        """Read the stored hours in a padded time range around a batch.

        If a zone has no observation past the margin on one side of that range, also read its
        nearest observation outside the range on that side.
        """
        ts = F.col("ts")
        zones = changes.select("zone_id").distinct()
        first, last = (
            changes.agg(hour_number(F.min(ts)), hour_number(F.max(ts)))
            .fillna(0)
            .first()
        )
        start = first - margin_hours - TYPICAL_GAP_HOURS
        end = last + margin_hours + TYPICAL_GAP_HOURS
        between = self.known.periods_between
        nearby = self.known.read(
            version,
            ts.between(_hour_literal(start), _hour_literal(end)),
            zones,
            between(start, end),
        )
        extents = self.extents.read(version, matching=zones)

        def read_nearest(
            endpoints: DataFrame, is_outside: Column, agg_func: Callable, periods: range
        ) -> DataFrame:
            """Read each zone's nearest observation outside the range.

            This is the zone's first or last observation, unless the batch falls inside a long gap.
            """
            if endpoints.filter(~is_outside).isEmpty():
                return self.known.read(version, matching=endpoints)
            outside = self.known.read(
                version, is_outside, endpoints.select("zone_id"), periods
            )
            aggs = (agg_func(name, ts).alias(name) for name in self.known.columns[1:])
            return outside.groupBy("zone_id").agg(*aggs)

        def get_gap_zone_endpoints(
            is_anchor: Column, has_more: Column, ts_col: str
        ) -> DataFrame:
            gap_zones = extents.filter(has_more).join(
                nearby.filter(is_anchor), ZONE, "left_anti"
            )
            return gap_zones.select("zone_id", F.col(ts_col).alias("ts"))

        start_ts = _hour_literal(start)
        end_ts = _hour_literal(end)
        last_keys = get_gap_zone_endpoints(
            ts < _hour_literal(first - margin_hours),
            F.col("first_ts") < start_ts,
            "last_ts",
        )
        first_keys = get_gap_zone_endpoints(
            ts > _hour_literal(last + margin_hours),
            F.col("last_ts") > end_ts,
            "first_ts",
        )
        earlier = read_nearest(
            last_keys, ts < start_ts, F.max_by, between(last_hour=start)
        )
        return append(
            nearby,
            earlier,
            read_nearest(first_keys, ts > end_ts, F.min_by, between(end)),
        )


def _hour_literal(hour: int) -> Column:
    return hour_start(F.lit(hour))


def _merge_extents(extents: DataFrame) -> DataFrame:
    bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    return extents.groupBy("zone_id").agg(*bounds)


class LoadInterpolation(_KnownHoursJob):
    """Maintain each zone's hourly load from its first to its last observation, interpolating gaps.

    A batch rewrites only its own hours and the adjacent gaps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.filled = self.table(
            "filled_hours",
            "zone_id bigint, ts timestamp_ntz, load_mw double, is_known boolean",
            ["zone_id", "ts"],
        )

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        observed = self._absorb(batch_df, version, margin_hours=0).withColumn(
            "is_next_changed", F.lead("is_changed").over(time_ordered_window(ZONE))
        )
        interpolated = (
            interpolate_linear(observed, ZONE, "load_mw")
            .filter(F.col("is_changed") | (F.col(IS_ADDED) & F.col("is_next_changed")))
            .withColumn("is_known", ~F.col(IS_ADDED))
        )
        self.filled.commit(version, interpolated)

    def result(self) -> DataFrame:
        return self.filled.read()


class ModelScoring(_KnownHoursJob):
    """Forecast next-hour load with the stored models for each hour observed since training.

    Missing lags are forward-filled within each zone. A late reading triggers rescoring of the
    forecasts whose lags include it or a value forward-filled from it.
    """

    def __init__(self, folder: str, store: ModelStore):
        super().__init__(store.spark, folder)
        self.models = filter_usable_models(store.fits()).filter(
            F.col("measure") == LOAD
        )
        self.n_lags = store.most_lags()
        self.predictions = self.table(
            "predictions",
            "zone_id bigint, ts timestamp_ntz, last_load double, n_known_lags int, "
            "prediction double",
            ["zone_id", "ts"],
        )

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        observed = self._absorb(batch_df, version, margin_hours=self.n_lags)
        history = observed.join(
            self.models.select("zone_id", "last_train_ts"), "zone_id"
        )
        max_ts = F.max("ts").over(unbounded_frame(time_ordered_window(ZONE)))
        fill_span = Span(
            hour_number("last_train_ts") + 1 - self.n_lags, hour_number("last_known")
        )
        forward_filled = forward_fill(
            history.withColumns({"known_ts": F.col("ts"), "last_known": max_ts}),
            ZONE,
            fill_span,
        ).filter(F.col("known_ts") <= F.col("ts"))
        lag_window = time_ordered_window(ZONE).rowsBetween(1 - self.n_lags, 0)
        lagged = forward_filled.withColumns(
            {
                "lags": F.reverse(F.collect_list("load_mw").over(lag_window)),
                "n_known_lags": F.count_if(~F.col(IS_ADDED)).over(lag_window),
                "is_affected": F.bool_or("is_changed").over(lag_window),
            }
        )
        to_score = lagged.filter(
            F.col("is_affected")
            & ~F.col(IS_ADDED)
            & (F.col("ts") >= F.col("last_train_ts"))
        ).select(
            "zone_id",
            add_hours("ts", 1).alias("ts"),
            F.col("load_mw").alias("last_load"),
            "n_known_lags",
            "lags",
        )
        joined = to_score.join(self.models, "zone_id")
        self.predictions.commit(
            version, joined.withColumn("prediction", prediction_expr("ts", "lags"))
        )

    def result(self) -> DataFrame:
        return self.predictions.read()

"""Streaming jobs for point lines with the schema of :func:`gridcast.plans.points.point_lines`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridcast.domain import GREEN_TYPES, LOAD, SERIES_KEYS
from gridcast.functions.clock import add_hours, add_minutes, hour_number, hour_start
from gridcast.functions.numbers import or_zero
from gridcast.operators.grid import within_range_of
from gridcast.operators.resample import with_closing_hour
from gridcast.operators.reshape import append
from gridcast.operators.runs import merge_intervals
from gridcast.plans.points import accepted_points, rejected_lines
from gridcast.plans.surplus import hourly_leader
from gridcast.streaming.job import StreamJob
from gridcast.workspace import cached

# A point is late if it arrives more than this many hours after its hourly bucket's timestamp.
DEADLINE_HOURS = 3

# A reporting gap longer than this counts as an outage and ends the session.
MAX_PAUSE_MINUTES = 60


def _is_late() -> Column:
    return F.col("landed_at") > add_hours("ts", DEADLINE_HOURS)


class _PointJob(StreamJob):
    """Base for jobs that resolve zones from a static lookup table."""

    def __init__(self, folder: str, zones: DataFrame):
        super().__init__(zones.sparkSession, folder)
        self.zones = zones

    def _points(self, stream: DataFrame) -> DataFrame:
        """Return the valid points, with their hourly bucket (the closing hour) in ``ts``."""
        return with_closing_hour(accepted_points(stream, self.zones))


def _parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", path)


class HourlyMasters(_PointJob):
    """Maintain hourly sums per series, and write rejected lines to ``quarantine``.

    Each batch, including late points, is added to the stored totals of the affected hours, so the
    job keeps no streaming state.
    """

    def __init__(self, folder: str, zones: DataFrame):
        super().__init__(folder, zones)
        self.quarantine = f"{folder}/quarantine"
        self.masters = self.table(
            "masters",
            "kind string, zone_id bigint, psr_type string, ts timestamp_ntz, quantity double, "
            "n_points bigint, n_late bigint",
            [*SERIES_KEYS, "ts"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._points(stream).select(
            *self.masters.keys,
            or_zero("quantity").alias("quantity"),
            F.lit(1).alias("n_points"),
            _is_late().cast("int").alias("n_late"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        rejected = rejected_lines(stream, self.zones)
        return super().writers(stream) | {
            "quarantine": _parquet_sink(rejected, self.quarantine)
        }

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        self.masters.accumulate(version, batch_df)

    def result(self) -> DataFrame:
        return self.masters.read()


class DistinctPoints(_PointJob):
    """Deduplicate readings, regardless of how late a duplicate arrives.

    ``dropDuplicates`` would keep a second copy of every reading in the state store and send all
    duplicates of a reading to one task. This job deduplicates map-side before the shuffle, then
    anti-joins against the existing output for the same time range.
    """

    def __init__(self, folder: str, zones: DataFrame):
        super().__init__(folder, zones)
        self.readings = self.table(
            "readings",
            "zone_id bigint, area_id string, psr_type string, end_time timestamp_ntz, "
            "quantity double",
            keys=(),
            time="end_time",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._points(stream).select(*self.readings.columns)

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        deduped = batch_df.distinct()
        if version == 0:
            self.readings.commit(version, deduped)
            return
        with cached(deduped):
            in_range = within_range_of(deduped, "end_time")
            seen = self.readings.read(
                version, in_range, periods=self.readings.periods_of(deduped)
            )
            join_condition = [
                deduped[name].eqNullSafe(seen[name]) for name in deduped.columns
            ]
            self.readings.commit(
                version, deduped.join(seen, join_condition, "left_anti")
            )

    def result(self) -> DataFrame:
        return self.readings.read()


class SurplusLeader(_PointJob):
    """Maintain the country with the highest surplus in each hour, using only on-time points.

    Late points are written to ``late_points`` and never change a published hour.
    """

    def __init__(self, folder: str, zones: DataFrame, countries: DataFrame):
        super().__init__(folder, zones)
        self.countries = countries
        self.zone_hours = self.table(
            "zone_hours",
            "zone_id bigint, ts timestamp_ntz, green_mw double, load_mw double",
            ["zone_id", "ts"],
        )
        self.leaders = self.table(
            "leaders",
            "ts timestamp_ntz, target bigint, surplus double, n_zones bigint",
            ["ts"],
        )
        self.late_points = f"{folder}/late_points"

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_load = F.col("kind") == LOAD
        quantity = F.col("quantity")
        is_eligible = (is_load | F.col("psr_type").isin(*GREEN_TYPES)) & ~_is_late()
        return (
            self._points(stream)
            .filter(is_eligible)
            .select(
                *self.zone_hours.keys,
                or_zero(F.when(~is_load, quantity)).alias("green_mw"),
                F.when(is_load, quantity).alias("load_mw"),
            )
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        late = self._points(stream).filter(_is_late())
        return super().writers(stream) | {
            "late_points": _parquet_sink(late, self.late_points)
        }

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        self.zone_hours.accumulate(version, batch_df)
        changed_hours = self.zone_hours.changes(version).select("ts").distinct()
        surplus = (
            self.zone_hours.read(matching=changed_hours)
            .filter(F.col("load_mw").isNotNull())
            .withColumn("surplus", F.col("green_mw") - F.col("load_mw"))
        )
        self.leaders.commit(version, hourly_leader(surplus, self.zones, self.countries))

    def result(self) -> DataFrame:
        return self.leaders.read()


class ReportingSessions(_PointJob):
    """Group each feed's points into reporting sessions. A late point can merge two sessions.

    Spark's streaming session windows emit a session only after the watermark has finalised it,
    so sessions are stored in a table and merged with those of each batch.
    """

    def __init__(self, folder: str, zones: DataFrame):
        super().__init__(folder, zones)
        self.sessions = self.table(
            "sessions",
            "zone_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
            "n_points bigint",
            ["zone_id", "session_start", "session_end"],
            time="session_end",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        reported = self._points(stream).filter(F.col("quantity").isNotNull())
        return reported.select("zone_id", "ts", "end_time")

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        # Points in one hour always share a session, so pre-aggregate to reduce high-volume zones.
        hourly = batch_df.groupBy("zone_id", "ts").agg(
            F.min("end_time").alias("session_start"),
            F.max("end_time").alias("session_end"),
            F.count("*").alias("n_points"),
            F.lit(True).alias("is_new"),
        )
        with cached(hourly):
            lower_bound = hour_number(
                add_minutes(F.min("session_start"), -MAX_PAUSE_MINUTES)
            )
            min_hour = hourly.agg(lower_bound).first()[0] or 0
            existing = self.sessions.read(
                version,
                where=F.col("session_end") >= hour_start(F.lit(min_hour)),
                matching=hourly.select("zone_id").distinct(),
                periods=self.sessions.periods_between(min_hour),
            )
            aggs = [
                F.sum("n_points").alias("n_points"),
                F.bool_or("is_new").alias("is_new"),
            ]
            bounds = "session_start", "session_end"
            merged = merge_intervals(
                append(hourly, existing), ["zone_id"], *bounds, MAX_PAUSE_MINUTES, aggs
            )
            superseded = existing.join(merged, self.sessions.keys, "left_anti")
            changes = append(merged.filter("is_new"), superseded)
            self.sessions.commit(version, changes, is_deleted=F.col("is_new").isNull())

    def result(self) -> DataFrame:
        return self.sessions.read()

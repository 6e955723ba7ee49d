"""Upserts on plain Parquet, using versioned, time-partitioned change sets and merge-on-read."""

import json
import sys
from bisect import bisect_left
from collections.abc import Callable, Container, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.functions.clock import hour_number
from gridcast.operators.grid import within_range_of
from gridcast.sources.storage import Storage
from gridcast.sources.tables import empty_dataframe
from gridcast.workspace import cached

VERSION = "_version"
IS_DELETED = "_is_deleted"

_PERIOD = "_period"

# Maps each partition to the directories that hold its data, oldest first.
_Layout = dict[int, list[str]]


class KeyedTable:
    """A single-writer table with one row per key and atomic commits, versioned from 0.

    Rows are partitioned into periods of ``period_hours`` by ``time``, which must be a key column.
    A commit writes only changed rows and becomes visible once its manifest, which lists the
    directories of every partition, is published. An interrupted commit is invisible and can be
    retried with the same version; retrying a completed one is a no-op. A partition with more than
    ``max_pieces`` directories is compacted into one without rewriting other partitions. A table
    without keys is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str | None = "ts",
        period_hours: int = 168,
        max_pieces: int = 24,
    ):
        if keys and time and time not in keys:
            raise ValueError(f"The time column {time} must be one of the keys")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.time = time
        self.period_hours = period_hours
        self.max_pieces = max_pieces
        self._stored = StructType.fromDDL(
            f"{schema}, {VERSION} bigint, {IS_DELETED} boolean"
        )
        self.columns = self._stored.names[:-2]
        self._storage = Storage(spark)

    def has_finished(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return self._storage.exists(self._record_path(version))

    def next_version(self, batch_id: str | None = None) -> int:
        """Return the next version, or the latest one if it already committed ``batch_id``."""
        limit = 1
        while self.has_finished(limit - 1):
            limit *= 2
        version = bisect_left(
            range(limit), True, key=lambda v: not self.has_finished(v)
        )
        is_rerun = (
            batch_id and version and self._record(version - 1)["batch_id"] == batch_id
        )
        return version - 1 if is_rerun else version

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that ``df`` falls in; there are few enough to collect safely."""
        return {period for (period,) in df.select(self._period()).distinct().collect()}

    def periods_between(
        self, first_hour: int = -sys.maxsize, last_hour: int = sys.maxsize
    ) -> range:
        """Return the partitions that overlap an inclusive range of hour numbers."""
        return range(
            first_hour // self.period_hours, last_hour // self.period_hours + 1
        )

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
        periods: Container[int] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        ``where`` is a predicate on key columns, and ``matching`` is semi-joined on a subset of the
        keys. The scan is pruned to ``periods``, which defaults to the partitions of the timestamps
        in ``matching``.
        """
        layout = self._layout(self.next_version() if before is None else before)
        if (
            layout
            and periods is None
            and matching is not None
            and self.time in matching.columns
        ):
            periods = self.periods_of(matching)
        if periods is not None:
            layout = {
                period: dirs for period, dirs in layout.items() if period in periods
            }
        return self._resolve(layout, where, matching)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted or deleted in ``version``."""
        return self._scan([f"{self.path}/changes-{version:010d}"]).select(*self.columns)

    def commit(
        self,
        version: int,
        df: DataFrame,
        is_deleted: Column | bool = False,
        batch_id: str | None = None,
    ) -> None:
        """Upsert ``df`` as ``version``, deleting the keys of rows where ``is_deleted`` is true.

        Keys must be unique in ``df``. Does nothing if the version is already committed.
        """
        if self.has_finished(version):
            return
        if version and not self.has_finished(version - 1):
            raise ValueError(
                f"Step {version} of {self.path} cannot come before step {version - 1}"
            )
        layout, delta_dir = self._layout(version), f"changes-{version:010d}"
        for period in self._write(
            df.withColumn(IS_DELETED, F.lit(is_deleted)), delta_dir, version
        ):
            layout.setdefault(period, []).append(delta_dir)
        if to_compact := {
            p: dirs for p, dirs in layout.items() if len(dirs) > self.max_pieces
        }:
            compacted_dir = f"compacted-{version:010d}"
            merged = self._resolve(to_compact).withColumn(IS_DELETED, F.lit(False))
            layout = {
                period: dirs
                for period, dirs in layout.items()
                if period not in to_compact
            }
            layout |= dict.fromkeys(
                self._write(merged, compacted_dir, version), [compacted_dir]
            )
        with self._storage.drafts(self._record_path(version)) as [staged]:
            self._storage.write_text(
                staged, json.dumps({"batch_id": batch_id, "periods": layout})
            )

    def merge(
        self, version: int, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``combine`` to ``df`` plus existing rows with its keys, and upsert the result."""
        if version == 0 or self.has_finished(version):
            self.commit(version, df)
            return
        with cached(df.select(*self.columns)) as incoming:
            existing = self.read(before=version, matching=incoming.select(*self.keys))
            self.commit(version, combine(incoming.unionByName(existing)))

    def accumulate(self, version: int, updates: DataFrame) -> None:
        """Add ``updates``, which may contain duplicate keys, to the stored totals."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            value_cols = [name for name in self.columns if name not in self.keys]
            return df.groupBy(*self.keys).agg(
                *(F.sum(name).alias(name) for name in value_cols)
            )

        self.merge(version, sum_by_key(updates), sum_by_key)

    def expired_folders(self) -> list[str]:
        """List directories no longer needed by future commits or a retry of the latest one."""
        latest = self.next_version() - 1
        referenced = {
            self._storage.qualified(self._folder(dir_name, period))
            for period, dirs in self._layout(max(latest, 0)).items()
            for dir_name in dirs
        }
        paths = self._storage.matching(
            f"{self.path}/{{changes,compacted}}-*/{_PERIOD}=*"
        )
        candidates = (path for path in paths if int(path.split("/")[-2][-10:]) < latest)
        return [path for path in candidates if path not in referenced]

    def _period(self) -> Column:
        hour = F.coalesce(hour_number(self.time), F.lit(0)) if self.time else F.lit(0)
        return F.floor(hour / self.period_hours).alias(_PERIOD)

    def _folder(self, dir_name: str, period: int | str) -> str:
        return f"{self.path}/{dir_name}/{_PERIOD}={period}"

    def _record_path(self, version: int) -> str:
        return f"{self.path}/steps/{version:010d}.json"

    def _record(self, version: int) -> dict:
        return json.loads(self._storage.read_text(self._record_path(version)))

    def _layout(self, before: int) -> _Layout:
        periods = self._record(before - 1)["periods"] if before else {}
        return {int(period): dirs for period, dirs in periods.items()}

    def _write(self, df: DataFrame, dir_name: str, version: int) -> list[int]:
        """Write ``df`` sorted by time to enable data skipping; return the partitions written."""
        cols = [F.col(field.name).cast(field.dataType) for field in self._stored]
        versioned = (
            df.withColumn(VERSION, F.lit(version))
            .select(*cols)
            .select("*", self._period())
        )
        rebalanced = versioned.hint("rebalance", _PERIOD)
        ordered = (
            rebalanced.sortWithinPartitions(_PERIOD, self.time)
            if self.time
            else rebalanced
        )
        writer = ordered.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(_PERIOD).parquet(f"{self.path}/{dir_name}")
        written_paths = self._storage.matching(self._folder(dir_name, "*"))
        return [int(path.rpartition("=")[2]) for path in written_paths]

    def _resolve(
        self,
        layout: _Layout,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        partitions = [
            [self._folder(name, period) for name in layout[period]] for period in layout
        ]
        base_only = [paths[0] for paths in partitions if len(paths) == 1]
        bases = [paths[0] for paths in partitions if len(paths) > 1]
        deltas = [path for paths in partitions for path in paths[1:]]
        if not self.keys:
            return self._scan(base_only + bases + deltas, where, matching).select(
                *self.columns
            )
        df = self._scan(base_only, where, matching)
        if deltas:
            # The base holds most of a partition's rows, so anti-join it instead of aggregating it.
            updates = self._scan(deltas, where, matching)
            latest = updates.groupBy(*self.keys).agg(
                F.max_by(F.struct("*"), VERSION).alias("_row")
            )
            unchanged = self._scan(bases, where, matching).join(
                latest, self.keys, "left_anti"
            )
            df = df.unionByName(unchanged).unionByName(latest.select("_row.*"))
        return df.filter(~F.col(IS_DELETED)).select(*self.columns)

    def _scan(
        self,
        paths: Sequence[str],
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self._stored)
        df = self.spark.read.schema(self._stored).parquet(
            *paths, recursiveFileLookup=True
        )
        if where is not None:
            df = df.filter(where)
        if matching is None:
            return df
        if self.time in matching.columns:
            df = df.filter(within_range_of(matching, self.time))
        return df.join(matching, matching.columns, "left_semi")

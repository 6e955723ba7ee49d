"""Incremental ingestion of XML responses into the hourly master tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.domain import SERIES_KEYS
from gridcast.functions.clock import Instant, hour_number
from gridcast.operators.grid import within_range_of
from gridcast.operators.reshape import append
from gridcast.plans import documents
from gridcast.streaming.job import StreamJob
from gridcast.workspace import cached, run_concurrently

_REQUEST_FIELDS = (
    "zone_code string, area_id string, doc_type string, period_start timestamp_ntz, "
    "period_end timestamp_ntz, fetched_at timestamp_ntz"
)
_COVERED_FIELDS = "first_ts timestamp_ntz, last_ts timestamp_ntz"
_MASTER_FIELDS = (
    "kind string, zone_id bigint, psr_type string, ts timestamp_ntz, area_id string, "
    "unit_name string, quantity double"
)


class DocumentIngest(StreamJob):
    """Maintain the hourly master tables for points with an end time in ``[start, end)``.

    A newer valid fetch of a request fully supersedes the previous one. To support this, the job
    stores each request's latest document and that document's hourly subtotals (``shares``). Hours
    affected by a batch are re-aggregated from these subtotals. Retracted subtotals, and hours with
    none remaining, have a null quantity and are deleted.
    """

    def __init__(self, folder: str, zones: DataFrame, start: Instant, end: Instant):
        super().__init__(zones.sparkSession, folder)
        self.zones = zones
        self.period = start, end
        keys = [*SERIES_KEYS, "ts"]
        self.masters = self.table("masters", _MASTER_FIELDS, keys)
        self.shares = self.table(
            "shares", f"doc_id bigint, {_MASTER_FIELDS}", ["doc_id", *keys]
        )
        self.requests = self.table(
            "requests",
            f"doc_id bigint, {_REQUEST_FIELDS}, {_COVERED_FIELDS}, "
            f"replaced struct<fetched_at timestamp_ntz, doc_id bigint, {_COVERED_FIELDS}>",
            documents.REQUEST,
            time="period_start",
        )
        self.quarantine = self.table(
            "quarantine",
            f"doc_id bigint, {_REQUEST_FIELDS}, body string, status string",
            keys=(),
            time="fetched_at",
        )

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        with cached(documents.inspect_documents(batch_df, self.zones)) as inspected:
            run_concurrently(
                self.spark,
                partial(self._update_requests, inspected, version),
                partial(self._quarantine, inspected, version),
            )
            self._update_shares(inspected, version)
        self._update_masters(version)

    def _quarantine(self, inspected: DataFrame, version: int) -> None:
        invalid = documents.faulty_documents(inspected)
        seen = self.quarantine.read(
            before=version, matching=invalid.select("doc_id", "fetched_at")
        )
        self.quarantine.commit(version, invalid.join(seen, "doc_id", "left_anti"))

    def _update_requests(self, inspected: DataFrame, version: int) -> None:
        keys = self.requests.keys
        bounds = ["first_ts", "last_ts"]
        incoming = documents.last_fetch_per_request(
            documents.with_hours_covered(inspected), bounds
        )
        existing = self.requests.read(before=version, matching=incoming.select(*keys))
        fetch = F.struct("fetched_at", "doc_id", *bounds)
        previous = F.col("replaced")
        joined = incoming.join(
            existing.select(*keys, fetch.alias("replaced")), keys, "left"
        )
        self.requests.commit(
            version, joined.filter(previous.isNull() | (fetch > previous))
        )

    def _update_shares(self, inspected: DataFrame, version: int) -> None:
        changes = self.requests.changes(version)
        latest_docs = inspected.join(changes, "doc_id", "left_semi")
        points = documents.typed_points(
            documents.document_points(latest_docs, ending=self.period)
        )
        subtotals = documents.hourly_sums(points, "doc_id")
        superseded = changes.select("replaced.*").dropna()
        bounds = hour_number(F.min("first_ts")), hour_number(F.max("last_ts"))
        first, last = superseded.agg(*bounds).first()
        if first is not None:
            ids = superseded.select("doc_id")
            periods = self.shares.periods_between(first, last)
            retracted = self.shares.read(
                version, within_range_of(ids, "doc_id"), ids, periods
            )
            subtotals = append(subtotals, retracted.drop("quantity"))
        self.shares.commit(version, subtotals, is_deleted=F.col("quantity").isNull())

    def _update_masters(self, version: int) -> None:
        keys = self.masters.keys
        quantity = F.col("quantity")
        changes = self.shares.changes(version)
        existing = self.shares.read(
            before=version, matching=changes.select(*keys).distinct()
        )
        active_doc_id = F.when(quantity.isNotNull(), F.col("doc_id"))
        totals = (
            append(changes, existing.join(changes, self.shares.keys, "left_anti"))
            .groupBy(*keys)
            .agg(
                F.min_by(F.struct(*documents.LABELS), active_doc_id).alias("first"),
                F.sum(quantity).alias("quantity"),
            )
            .select(*keys, "first.*", quantity)
        )
        self.masters.commit(version, totals, is_deleted=quantity.isNull())

    def result(self) -> DataFrame:
        return self.masters.read()

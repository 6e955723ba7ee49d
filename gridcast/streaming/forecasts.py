"""A serving table of the latest published forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.published import FORECAST_KEYS, aggregate_issues, get_latest_issues
from gridcast.streaming.job import StreamJob


class LatestForecasts(StreamJob):
    """Maintain the mean prediction of the latest forecast issue per zone, measure and hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.serving = self.table(
            "serving",
            "zone_id bigint, measure string, ts timestamp_ntz, issued_at timestamp_ntz, "
            "prediction double, n_rows bigint",
            FORECAST_KEYS,
        )

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        self.serving.merge(
            version, get_latest_issues(aggregate_issues(batch_df)), self._combine
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        """Return the latest issue per key, using a weighted mean as an issue can span batches."""
        weighted_mean = F.sum(F.col("prediction") * F.col("n_rows")) / F.sum("n_rows")
        by_issue = df.groupBy(*FORECAST_KEYS, "issued_at").agg(
            weighted_mean.alias("prediction"), F.sum("n_rows").alias("n_rows")
        )
        return get_latest_issues(by_issue)

    def result(self) -> DataFrame:
        return self.serving.read()

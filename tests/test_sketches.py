"""Test that approximate queries stay within their error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from gridcast.functions.clock import hour_start
from gridcast.operators.sketches import quantile_summary
from gridcast.plans.quality import reporting_series
from gridcast.queries.quality import (
    approx_generation_quantiles,
    approx_reporting_series,
)
from gridcast.queries.surplus import approx_forecast_error_bands
from tests.support import assert_same_rows, collect_rows


def _assert_ranks(estimates_df, sorted_groups_df, probabilities, rank_error):
    groups = {row[:2]: row[2] for row in collect_rows(sorted_groups_df)}
    rows = collect_rows(estimates_df)
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in groups.items()]
    )
    for row in rows:
        values = groups[row[:2]]
        assert sorted(row[3:]) == list(row[3:])
        for prob, estimate in zip(probabilities, row[3:], strict=True):
            ranks = [
                rank
                for rank, v in enumerate(values, start=1)
                if abs(v - estimate) <= 1e-6
            ]
            assert (
                min(abs(r - prob * len(values)) for r in ranks)
                <= rank_error * len(values) + 1
            )


def test_quantile_rank_error_is_bounded_across_many_partitions(spark):
    n = 400_009
    permuted_df = spark.range(n, numPartitions=64).select(
        (F.col("id") * 7919 % n).alias("v")
    )
    summary = quantile_summary(permuted_df, [], "v", (5, 50, 95), 0.0005).first()
    assert summary[1:] == pytest.approx(
        (0.05 * n, 0.5 * n, 0.95 * n), abs=0.0005 * n + 1
    )


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    readings_df = spark.range(200_000).select(
        (F.col("id") % 5000).alias("zone_id"),
        F.lit("B01").alias("psr_type"),
        hour_start(F.floor(F.col("id") / 5000)).alias("ts"),
        F.lit(1.0).alias("quantity"),
    )
    duplicated_df = readings_df.union(
        readings_df.filter("zone_id % 3 = 0")
    ).repartition(5)
    baseline_df = reporting_series(readings_df).drop("n_rows")
    assert_same_rows(reporting_series(duplicated_df).drop("n_rows"), baseline_df)
    assert baseline_df.filter("span = 'all'").first()[1:] == pytest.approx(
        (5000, 200_000), rel=0.05
    )

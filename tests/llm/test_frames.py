"""Test that salted operations match unsalted results and spread a hot key across tasks."""

import pytest
from pyspark.sql import functions as F

from gridcast.llm.frames import salted_lookup, with_group_aggregates

N_ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    """Build a skewed DataFrame (half the rows have key 0) with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(N_ROWS).withColumn("key", F.col("id") * (F.col("id") % 2))


def max_rows_per_task(df):
    table = df.select(F.spark_partition_id().alias("task"), "*").toArrow()
    return table["task"].to_pandas().value_counts().max()


def test_salted_lookup_spreads_hot_key_and_keeps_unmatched_rows(rows):
    lookup_df = rows.sparkSession.range(100).selectExpr("id AS key", "id + 1 AS value")
    actual = salted_lookup(rows, lookup_df, ["key"], "id")
    expected = rows.join(lookup_df, "key", "left")
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert max_rows_per_task(actual) < N_ROWS / 3


def test_group_aggregates_spread_hot_key(rows):
    actual = with_group_aggregates(rows, ["key"], "id", size=(F.sum, F.lit(1)))
    assert {(row.key == 0, row.size) for row in actual.collect()} == {
        (True, N_ROWS / 2),
        (False, 1),
    }
    assert max_rows_per_task(actual) < N_ROWS / 3

"""Tests for keyed Parquet table upserts, deletes, pruning, compaction and interrupted commits."""

from pathlib import PurePath

import pytest
from pyspark.sql import functions as F

from gridcast.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, make_dataframe, hour

SCHEMA = "ts timestamp_ntz, v double"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ["ts"], period_hours=24, max_pieces=2
    )


def rows(spark, values_by_hour: dict):
    return make_dataframe(
        spark,
        SCHEMA,
        [(hour(offset), value) for offset, value in values_by_hour.items()],
    )


def test_reads_latest_version_of_each_key_across_compactions(spark, table):
    commits = [
        ({0: 1, 1: 1}, []),
        ({1: 2, 2: 2}, [0]),
        ({3: None}, [2]),
        ({0: 4}, [1]),
        ({}, []),
    ]
    snapshots = [{}]
    for version, (upserts, deletes) in enumerate(commits):
        changes_df = rows(spark, upserts | dict.fromkeys(deletes, -1))
        table.commit(version, changes_df, is_deleted=F.col("v").eqNullSafe(-1))
        snapshots.append(
            {k: v for k, v in (snapshots[-1] | upserts).items() if k not in deletes}
        )
    for version, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(before=version), rows(spark, snapshot))
    assert get_scanned_partitions(table.read()) == {
        ("compacted-0000000002", 0),
        ("changes-0000000003", 0),
    }


def get_scanned_partitions(df) -> set[tuple[str, int]]:
    """Return (segment directory, day offset from ``hour(0)``) for each scanned partition."""
    partition_dirs = (PurePath(file).parts[-3:-1] for file in df.inputFiles())
    return {
        (segment, int(period.partition("=")[2]) - 19078)
        for segment, period in partition_dirs
    }


def test_single_day_batch_scans_and_compacts_only_its_partition(spark, table):
    table.commit(0, rows(spark, {24 * day: 1 for day in range(5)}))
    batch_df = rows(spark, {48: 1, 50: 1})
    assert get_scanned_partitions(table.read(matching=batch_df.select("ts"))) == {
        ("changes-0000000000", 2)
    }

    for version in (1, 2):
        table.accumulate(version, batch_df)
    unchanged_partitions = {("changes-0000000000", day) for day in (0, 1, 3, 4)}
    assert get_scanned_partitions(table.read()) == unchanged_partitions | {
        ("compacted-0000000002", 2)
    }
    assert_same_rows(
        table.read(), rows(spark, {0: 1, 24: 1, 48: 3, 50: 2, 72: 1, 96: 1})
    )

    assert table.expired_folders() == []
    table.commit(3, rows(spark, {}))
    expired_partitions = [
        PurePath(folder).parts[-2:] for folder in table.expired_folders()
    ]
    assert expired_partitions == [
        (f"changes-000000000{version}", "_period=19080") for version in range(3)
    ]


def test_replaying_committed_version_is_idempotent(spark, table):
    for version in (0, 1, 1, 2, 2):
        table.accumulate(version, rows(spark, {0: 1, version + 1: 5}))
    assert_same_rows(table.read(), rows(spark, {0: 3, 1: 5, 2: 5, 3: 5}))


def test_interrupted_commit_is_not_visible_and_can_be_retried(spark, table, tmp_path):
    table.commit(0, rows(spark, {0: 1}))
    uncommitted_df = rows(spark, {0: 99}).selectExpr(
        "*", "1L AS _version", "false AS _is_deleted"
    )
    uncommitted_df.write.parquet(str(tmp_path / "changes-0000000001" / "_period=19078"))

    assert_same_rows(table.read(), rows(spark, {0: 1}))
    table.commit(table.next_version(), rows(spark, {1: 2}))
    assert_same_rows(table.read(), rows(spark, {0: 1, 1: 2}))


def test_versions_cannot_be_skipped(spark, table):
    with pytest.raises(ValueError, match="before step 0"):
        table.commit(1, rows(spark, {0: 1}))


def test_table_without_keys_is_append_only(spark, tmp_path):
    log_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, keys=(), period_hours=24, max_pieces=2
    )
    for version in range(4):
        log_table.commit(version, rows(spark, {0: 1}))
    assert log_table.read().count() == 4

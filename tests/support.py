"""Helpers for building inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def hour(number: float) -> datetime:
    """Return the timestamp ``number`` hours after 2022-03-27 00:00, the day European DST began."""
    return datetime(2022, 3, 27) + timedelta(hours=number)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from row tuples and a flat Spark DDL schema."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from row tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_rows(result) -> list[tuple]:
    """Collect the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def collect_column_in_time_order(df: DataFrame, name: str) -> list:
    """Collect one column of a single time series, ordered by timestamp."""
    return [value for (value,) in collect_rows(df.orderBy("ts").select(name))]


def _is_close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, list) and isinstance(right, list) and len(left) == len(right):
        return all(_is_close(a, b, tolerance) for a, b in zip(left, right, strict=True))
    are_numbers = isinstance(left, float) and isinstance(right, int | float)
    return are_numbers and math.isclose(
        left, right, rel_tol=tolerance, abs_tol=10 * tolerance
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results are equal as multisets of rows, within a floating-point tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    is_inexact = [
        bool({float, list} & set(map(type, column))) for column in zip(*actual)
    ]
    exact_first_indices = sorted(range(len(is_inexact)), key=is_inexact.__getitem__)

    def sort_key(row: tuple) -> list:
        return [(row[index] is not None, row[index]) for index in exact_first_indices]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert _is_close(
            list(actual_row), list(expected_row), tolerance
        ), f"{actual_row} should be {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, name: str, value: str):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)

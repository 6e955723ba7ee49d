"""Numeric column expressions for megawatt values."""

import operator
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.domain import TOLERANCE_MW
from gridcast.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one check suffices."""
    return F.abs(value) < float("inf")


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null so that aggregates ignore them."""
    return F.when(is_finite(value), as_column(value))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum across columns in the given order, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, columns))


def differs_beyond_tolerance(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Check whether the values differ by more than the rounding tolerance or only one is null."""
    old, new = as_column(old), as_column(new)
    return F.coalesce(F.abs(old - new) > TOLERANCE_MW, old.isNull() != new.isNull())


def root_mean_square(error: Column) -> Column:
    """Aggregate non-null errors to their root mean square (RMSE)."""
    return F.sqrt(F.avg(error * error))


def floor_fraction(count: Column, share: float) -> Column:
    """Compute ``floor(share * count)`` with integer arithmetic, so 0.29 * 100 gives 29, not 28."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    ratio = Fraction(share).limit_denominator()
    return F.call_function(
        "div", count.cast("long") * ratio.numerator, F.lit(ratio.denominator)
    )

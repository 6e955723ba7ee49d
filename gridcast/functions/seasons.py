"""Cyclical (sine/cosine) encoding of calendar features, making December adjacent to January."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions import ColumnOrName

# Round so that symmetric angles give identical values. Otherwise, scaling would amplify
# floating-point noise in a constant feature.
SEASON_DECIMALS = 12


def _round_seasonal(value: Column) -> Column:
    scale = 10.0**SEASON_DECIMALS
    return F.rint(value * scale) / scale + 0.0


def encode_cyclical(
    name: str, position: Column, period: Column | int
) -> dict[str, Column]:
    """Encode ``position`` in a cycle of length ``period`` as ``<name>_sin`` and ``<name>_cos``."""
    angle = 2 * math.pi * position / period
    return {
        f"{name}_sin": _round_seasonal(F.sin(angle)),
        f"{name}_cos": _round_seasonal(F.cos(angle)),
    }


def cyclical_calendar(ts: ColumnOrName) -> dict[str, Column]:
    """Return sine/cosine features for the month (January is 1), weekday (Monday is 0) and hour."""
    return (
        encode_cyclical("month", F.month(ts), 12)
        | encode_cyclical("weekday", F.weekday(ts), 7)
        | encode_cyclical("hour", F.hour(ts), 24)
    )


def seasonal_fourier(
    ts: ColumnOrName, week_period: Column | int, day_period: Column | int
) -> dict[str, Column]:
    """Return sine/cosine features for the ISO week and the day of the month."""
    week_features = encode_cyclical("week", F.weekofyear(ts), week_period)
    return week_features | encode_cyclical("day", F.dayofmonth(ts), day_period)

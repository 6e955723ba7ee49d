"""Strict parsers and formatters for the feeds' text formats. Malformed input parses to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from gridcast.functions import ColumnOrName, as_column
from gridcast.functions.clock import add_minutes, to_utc_ntz

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_PERIOD_TIME = rf"\A{_DAY}T\d\d:\d\dZ\z"
_UTC_POINT_TIME = rf"\A{_DAY}T\d\d:\d\d(?:\+00:00)?Z\z"
_OFFSET_POINT_TIME = rf"\A{_DAY}T\d\d:\d\d{_OFFSET}Z\z"
_PLAIN_TIME = rf"\A{_DAY} \d\d:\d\d:\d\d\z"
_ENDS_IN_OFFSET = r":\d\d(?:\.\d+)? ?[+-]\d\d(?::?\d\d)?Z?\z"
_QUANTITY = r"\A *-?\d+(?:\.\d+)? *\z"
_SEPARATOR = "\x01"
_BAD_POSITION = r"\x01(?!0*[1-9]\d{0,5}(?:\x01|\z))"
_RESOLUTION = r"\APT(\d+)M\z"

MINUTES_PER_DAY = 1440

# Enough decimal places to format the smallest double without scientific notation.
_MOST_DECIMALS = 340


def _parse_minute_timestamp(text: Column) -> Column:
    return text.substr(1, 16).try_cast("timestamp_ntz")


def parse_period_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format ``2022-01-01T00:15Z``."""
    text = as_column(text)
    return F.when(text.rlike(_PERIOD_TIME), _parse_minute_timestamp(text))


def parse_point_time(text: ColumnOrName) -> Column:
    """Parse a point timestamp and normalize it to UTC.

    Accepts ``2022-01-01T00:15Z``, ``2022-01-01 00:15:00`` and ``2022-01-01T01:15+01:00Z``.
    """
    text = as_column(text)
    offset = text.substr(18, 2).try_cast("int") * 60 + text.substr(21, 2).try_cast(
        "int"
    )
    utc_shift = F.when(text.substr(17, 1) == "+", -offset).otherwise(offset)
    return (
        F.when(text.rlike(_UTC_POINT_TIME), _parse_minute_timestamp(text))
        .when(text.rlike(_PLAIN_TIME), text.try_cast("timestamp_ntz"))
        .when(
            text.rlike(_OFFSET_POINT_TIME),
            add_minutes(_parse_minute_timestamp(text), utc_shift),
        )
    )


def convert_cell(
    cell: ColumnOrName, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a cell of an exchange file to ``target_type``.

    Time-zone-aware timestamps are converted to UTC, and strings like ``2.0`` are valid integer IDs.
    """
    cell = as_column(cell)
    if source_type == TimestampType() and target_type == TimestampNTZType():
        return to_utc_ntz(cell)
    if source_type == StringType() and target_type == TimestampNTZType():
        with_seconds = F.regexp_replace(
            cell, r"([T ]\d\d:\d\d) ?([+-][\d:]+)Z?\z", "$1:00$2"
        )
        utc_ts = to_utc_ntz(F.rtrim(with_seconds, F.lit("Z")).try_cast("timestamp"))
        return F.when(cell.rlike(_ENDS_IN_OFFSET), utc_ts).otherwise(
            cell.try_cast(target_type)
        )
    if source_type == StringType() and isinstance(target_type, IntegralType):
        without_zeros = F.regexp_replace(cell, r"\.0*\z", "")
        return F.coalesce(
            cell.try_cast(target_type), without_zeros.try_cast(target_type)
        )
    return cell.try_cast(target_type)


def format_plain_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``2022-01-01 00:15:00``."""
    return as_column(ts).cast("string")


def format_point_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``2022-01-01T00:15+00:00Z``, the format used in point files."""
    truncated = F.substring_index(format_plain_time(ts), ":", 2)
    return F.concat(F.replace(truncated, F.lit(" "), F.lit("T")), F.lit("+00:00Z"))


def format_month(ts: ColumnOrName) -> Column:
    """Format a timestamp or date as year and month, such as ``2022-01``."""
    return F.substring_index(as_column(ts).cast("date").cast("string"), "-", 2)


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a plain decimal number, optionally space-padded. ``NaN`` and ``1,250`` give null."""
    text = as_column(text)
    return F.when(text.rlike(_QUANTITY), text.try_cast("double"))


def format_quantity(value: ColumnOrName) -> Column:
    """Format a number without scientific notation so it round-trips via :func:`parse_quantity`."""
    text = as_column(value).cast("string")
    fixed_point = F.call_function(
        "format_number", value, F.lit("0." + "#" * _MOST_DECIMALS)
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def parse_positions(positions: ColumnOrName) -> Column:
    """Parse an array of point positions; null unless all are digit strings from 1 to 999999.

    One regex match on the joined array is much cheaper than one match per element.
    """
    positions = as_column(positions)
    joined = F.array_join(F.array_prepend(positions, "1"), _SEPARATOR, "")
    return F.when(~joined.rlike(_BAD_POSITION), positions.try_cast("array<int>"))


def parse_resolution(text: ColumnOrName) -> Column:
    """Parse a duration like ``PT15M`` to 15. Only durations in minutes, up to a day, are valid."""
    minutes = F.regexp_extract(text, _RESOLUTION, 1).try_cast("int")
    return F.when(minutes.between(1, MINUTES_PER_DAY), minutes)

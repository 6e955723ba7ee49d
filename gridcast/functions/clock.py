"""UTC timestamp arithmetic.

All timestamps are ``timestamp_ntz``. ``date_trunc``, ``date_format`` and ``unix_micros`` would
convert them through the session time zone and lose an hour at the spring DST transition, so this
module never applies those functions to a ``timestamp_ntz``.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions import ColumnOrName, as_column

Instant = str | date | datetime

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc_datetime(value: Instant) -> datetime:
    """Convert an ISO string, date or datetime to a naive UTC datetime, applying any offset."""
    parsed = datetime.fromisoformat(str(value))
    return parsed.replace(tzinfo=None) - parsed.utcoffset() if parsed.tzinfo else parsed


def instant(value: Instant) -> Column:
    """Return the result of :func:`to_utc_datetime` as a ``timestamp_ntz`` literal."""
    return F.lit(to_utc_datetime(value).isoformat()).cast("timestamp_ntz")


def hour_number(ts: ColumnOrName) -> Column:
    """Convert ``ts`` to hours since the Unix epoch, rounded down."""
    return F.unix_date(as_column(ts).cast("date")).cast("long") * 24 + F.hour(ts)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert hours since the Unix epoch to a timestamp; the inverse of :func:`hour_number`."""
    return F.timestamp_add("HOUR", epoch_hour, F.expr(_EPOCH))


def add_hours(ts: ColumnOrName, hours: Column | int) -> Column:
    """Add an integer number of hours to ``ts``."""
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def add_minutes(ts: ColumnOrName, minutes: Column | int) -> Column:
    """Add an integer number of minutes to ``ts``."""
    return F.timestamp_add("MINUTE", F.lit(minutes), ts)


def _is_on_minute(ts: ColumnOrName, minute: int) -> Column:
    return (F.minute(ts) == minute) & (F.date_part(F.lit("SECOND"), ts) == 0)


def is_whole_hour(ts: ColumnOrName) -> Column:
    """Check whether ``ts`` is exactly on an hour boundary; null if ``ts`` is null."""
    return _is_on_minute(ts, 0)


def ceil_hour(ts: ColumnOrName) -> Column:
    """Round ``ts`` up to a whole hour."""
    return F.when(is_whole_hour(ts), as_column(ts)).otherwise(
        hour_start(hour_number(ts) + 1)
    )


def round_hour(ts: ColumnOrName) -> Column:
    """Round ``ts`` to the nearest hour, rounding half to even."""
    carry = F.when(_is_on_minute(ts, 30), F.hour(ts) % 2).otherwise(
        (F.minute(ts) >= 30).cast("int")
    )
    return F.when(is_whole_hour(ts), as_column(ts)).otherwise(
        hour_start(hour_number(ts) + carry)
    )


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def interval_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional minutes."""
    return _seconds_between(start, end).cast("double") / 60


def mean_time(ts: ColumnOrName) -> Column:
    """Aggregate non-null timestamps to their exact mean, truncated to microseconds."""
    # Offsets from year 0 are always positive, so integer division always rounds down.
    origin = F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")
    micros = (_seconds_between(origin, ts) * 1_000_000).cast("decimal(28,0)")
    mean = F.call_function("div", F.sum(micros), F.nullif(F.count(ts), F.lit(0)))
    return F.timestamp_add("MICROSECOND", mean, origin)


def to_utc_ntz(ts: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp, such as a file's mtime, to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH))


def point_interval(
    period_start: ColumnOrName,
    position: ColumnOrName,
    minutes: ColumnOrName,
    anchor: str = "end",
) -> tuple[Column, Column]:
    """Return the start and end of the point at ``position``, given a resolution in ``minutes``.

    ``anchor`` selects which boundary of point 1 aligns with the period start. The hourly master
    tables are defined with ``"end"``, which shifts every interval one step earlier; ``"start"``
    gives the actual interval.
    """
    if anchor not in ("start", "end"):
        raise ValueError(f"anchor must be 'start' or 'end', not {anchor!r}")
    steps = as_column(position).cast("long") - (1 if anchor == "end" else 0)
    step = as_column(minutes)
    return add_minutes(period_start, (steps - 1) * step), add_minutes(
        period_start, steps * step
    )

"""``DataFrame -> DataFrame`` steps on a panel of time series, with column names as parameters.

Raw readings may be skewed without limit, so they only meet aggregates that combine on the map
side, or windows that are cut into slices. Once a panel has one row per series and hour, no series
is longer than the calendar (8,760 rows a year) and a window per series is safe.
"""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec


def time_ordered_window(keys: Sequence[str], time: str = "ts") -> WindowSpec:
    """The rows of each series from earliest to latest."""
    return Window.partitionBy(*keys).orderBy(time)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """From a series' first row up to and including the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """All rows of a series. Keeping the order lets it share a pass with the ordered frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

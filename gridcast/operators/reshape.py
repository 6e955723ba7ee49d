"""Pivot, unpivot and union helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AGGREGATES = {
    "mean": F.avg,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}
_ORDERED_AGGREGATES = {"first": F.min_by, "last": F.max_by}


def _aggregate(name: str, column: Column, order: str | None) -> Column:
    if name in _AGGREGATES:
        return _AGGREGATES[name](column)
    if name not in _ORDERED_AGGREGATES:
        supported = ", ".join([*_AGGREGATES, *_ORDERED_AGGREGATES])
        raise ValueError(f"Unknown aggregate {name!r}; choose from {supported}")
    if order is None:
        raise ValueError(f"The aggregate {name!r} needs an order column")
    return _ORDERED_AGGREGATES[name](column, F.when(column.isNotNull(), F.col(order)))


def pivot_cells(
    pivot_col: str,
    value: str,
    aliases: Mapping[str | int, str],
    aggregate: str = "mean",
    order: str | None = None,
) -> list[Column]:
    """Build one aggregate of ``value`` per ``pivot_col`` label, named according to ``aliases``.

    Conditional aggregates need one shuffle where ``GroupedData.pivot`` needs two. ``first`` and
    ``last`` take the non-null value with the lowest and highest ``order``.
    """
    return [
        _aggregate(
            aggregate, F.when(F.col(pivot_col) == label, F.col(value)), order
        ).alias(name)
        for label, name in aliases.items()
    ]


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    labels: Sequence[str | int],
    values: Sequence[str],
    aggregate: str = "mean",
    order: str | None = None,
    template: str = "{value}_{label}",
) -> DataFrame:
    """Pivot to one row per ``index``, with a column per pair of ``values`` and ``labels``."""
    agg_exprs = []
    for value in values:
        aliases = {label: template.format(value=value, label=label) for label in labels}
        agg_exprs += pivot_cells(pivot_col, value, aliases, aggregate, order)
    return df.groupBy(*index).agg(*agg_exprs)


def unpivot_measures(
    df: DataFrame, index: Sequence[str], fields: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Unpivot to one row per ``index`` and ``measure``, with the columns defined in ``fields``.

    The columns may be window expressions. They are evaluated before unpivoting, so all measures
    of a zone share a single sort.
    """
    structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            *(c.alias(name) for name, c in columns.items()),
        )
        for measure, columns in fields.items()
    ]
    return df.select(*index, F.array(*structs).alias("_rows")).select(
        *index, F.inline("_rows")
    )


def unpivot_series(
    df: DataFrame, index: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Unpivot the measure columns to long format: ``index``, ``measure`` and ``value``."""
    renamed = df.select(*index, *(F.col(name).alias(m) for m, name in measures.items()))
    return renamed.unpivot(list(index), list(measures), "measure", "value")


def append(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending ``label_col`` to identify the source of each row."""
    return append(
        *(df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items())
    )

"""Approximate summaries whose size is independent of a group's row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantile_summary(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Compute ``n_values`` and approximate percentiles per group, named like ``p05`` for 5.

    Each estimate is a value from the group, within ``rank_error * n_values`` of the exact rank.
    """
    quantiles = [pct / 100 for pct in percentiles]
    estimates = F.percentile_approx(value, quantiles, math.ceil(1 / rank_error))
    pct_cols = [
        F.col("_estimates")[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.count(value).alias("n_values"), estimates.alias("_estimates"))
        .select(*keys, "n_values", *pct_cols)
    )

"""Lookups and filters on the zone dimension table.

The table grows with the data, so these joins do not force a broadcast. They expect one row per
zone and hour; use :func:`gridcast.operators.skew.join_lookup` for raw rows.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.domain import COUNTRY_IDS, UNMODELLED_COUNTRIES


def zone_ids_by_code(zones: DataFrame) -> DataFrame:
    """Return the lowest ``zone_id`` per ``zone_code`` so duplicate codes cannot fan out a join."""
    return zones.groupBy("zone_code").agg(F.min("zone_id").alias("zone_id"))


def modelled_zones(
    zones: DataFrame, excluded: Sequence[str] = UNMODELLED_COUNTRIES
) -> DataFrame:
    """Filter out zones in the ``excluded`` countries."""
    return zones.filter(~F.col("country").isin(list(excluded)))


def with_country(df: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Add each zone's ``country``. The default inner join drops rows with unknown zones."""
    return df.join(zones.select("zone_id", "country"), "zone_id", how)


def country_id(ids: Mapping[str, int] = COUNTRY_IDS) -> Column:
    """Map the ``country`` column to its ID, or null if it is not in ``ids``."""
    ids_by_code = F.create_map(*map(F.lit, chain.from_iterable(ids.items())))
    return F.try_element_at(ids_by_code, F.col("country")).cast("long")

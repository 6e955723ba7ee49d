"""Split hourly series into bounded-size blocks, the unit of work for fitting and scoring."""

import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# About a year: a block's feature matrix takes 5 MB, and its moments take 25 kB.
BLOCK_HOURS = 8192

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def get_block_id(hour: Column, block_hours: int) -> Column:
    """Return the id of the block that contains the given hour number."""
    return F.floor(hour / block_hours)


def assign_blocks(
    hourly_df: DataFrame, n_lags: int, block_hours: int, position: str = "hour"
) -> DataFrame:
    """Add ``block`` by hour number, replicating rows into later blocks that need them as lags."""
    hour = F.col(position)
    block_ids = F.sequence(
        get_block_id(hour, block_hours), get_block_id(hour + n_lags, block_hours)
    )
    return hourly_df.withColumn("block", F.explode(block_ids))


def build_result_schema(
    df: DataFrame, keys: Sequence[str], fields_ddl: str
) -> tuple[StructType, pa.Schema]:
    """Build nullable Spark and Arrow schemas: the ``keys`` of ``df``, then ``fields_ddl``."""
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(fields_ddl)]
    )
    schema = schema.toNullable()
    return schema, to_arrow_schema(schema)

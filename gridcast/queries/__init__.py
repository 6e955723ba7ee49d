"""Predefined reports and jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write files use a new
directory under ``spark.checkpoint.dir``; call the underlying job to choose the output paths. Each
module has a companion ``<module>_sql`` with equivalent DuckDB SQL, and the tests compare the two.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "ingestion",
    "processing",
    "quality",
    "features",
    "surplus",
    "models",
    "streams",
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in this package's modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }

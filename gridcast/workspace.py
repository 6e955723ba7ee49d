"""Helpers for storing intermediate results and reusing them across several outputs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gridcast-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to the checkpoint directory and reading it back.

    The files survive executor loss and are removed when the application ends.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    Storage(spark).remove_at_exit(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising, so no write is left running.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcast.llm.arrays import Texts
from gridcast.operators.skew import get_shuffle_partitions
from gridcast.sources.storage import Storage
from gridcast.workspace import new_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TextAnnotator = Callable[[Texts], Mapping[str, np.ndarray | pa.Array | list]]
Aggregate = Callable[[Column | str], Column]


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(named(text_col).cast("string"), F.lit("")).cast("binary")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [named(name) for name in df.columns if name.lower() not in excluded]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def annotate(
    docs: DataFrame,
    text_col: str,
    annotator: TextAnnotator,
    ddl: str,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by running ``annotator`` on each text, without a shuffle.

    ``annotator`` receives whole texts in batches of about ``batch_bytes``, which bounds its memory
    use. Only the text column is sent to Python. New columns replace input columns of the same name.
    """
    schema = ddl_to_arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def annotate_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for batch in Texts.of(texts).batches(batch_bytes):
                yield pa.record_batch(
                    dict(annotator(batch)), schema=schema
                ).to_struct_array()

    # Unlike struct field access, a generator stops downstream filters from re-evaluating the UDF.
    fields = F.inline(F.array(annotate_udf(text_bytes(text_col))))
    return docs.select(*columns_except(docs, schema.names), fields)


def select_rows_by_id(
    docs: DataFrame, ids_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """For each ``doc_id`` in ``ids_df``, return the original row whose text sorts first."""
    keyed = docs.select(
        named(id_col).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    id_window = Window.partitionBy("doc_id").orderBy(F.col("row")[text_col])
    matched = keyed.join(ids_df.select("doc_id"), "doc_id", "left_semi")
    return (
        matched.withColumn("n", F.row_number().over(id_window))
        .where("n = 1")
        .select("row.*")
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and return a scan of it.

    Its shuffle files are cleaned up immediately. The output is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    Storage(spark).remove_at_exit(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.count_if(condition).alias("rows")), label
    )
    return materialized, observation.get["rows"]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    **aggregates: tuple[Aggregate, Column | str],
) -> DataFrame:
    """Add group aggregates to every row, like a window function but salted to handle skew.

    Each aggregate is ``(F.sum | F.min | F.max, column)``. A group is split by ``salt_by`` into at
    most one bucket per shuffle partition, and only the partial aggregates are combined in a single
    task. Keys must not be null.
    """
    salted = _with_salt(df, salt_by)
    partial_aggs = [
        agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items()
    ]
    buckets = salted.groupBy(*keys, "_salt").agg(*partial_aggs)
    group_window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_fn(name).over(group_window)
        for name, (agg_fn, _) in aggregates.items()
    }
    buckets = buckets.withColumns(final_aggs)
    return salted.join(buckets, [*keys, "_salt"]).drop("_salt")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join a lookup table with unique keys, replicating each row only to its key's salts."""
    salted = _with_salt(df, salt_by)
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def _with_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )

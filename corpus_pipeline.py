"""Pipeline from raw documents to mixed, tokenised training data, built on ``gridcast.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve their input columns, including extra columns of any name.
Texts are never truncated, nulls in columns that a stage does not read pass through, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import bpe
from gridcast.llm.exact_dedup import drop_exact_duplicates
from gridcast.llm.frames import materialize
from gridcast.llm.jaccard_join import JaccardJoin
from gridcast.llm.mixing import mix_sources
from gridcast.llm.quality_rules import drop_low_quality
from gridcast.llm.queries import read_table, load_word_vocabulary


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive.

    Null and empty texts are dropped. Rows are evaluated independently, so duplicate rows and null
    ids are kept.
    """
    return drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id.

    Null text is treated as empty. Duplicate rows are kept once, and rows with a null id are
    dropped.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null and empty texts never match and are kept. Duplicate rows are kept once, and rows with a
    null id are dropped.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until one is exhausted.

    A null source forms its own group. Duplicate rows and rows with a null id or text are treated
    like any other row.
    """
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, and include the decoded text to show what a model will read.

    Null or empty text yields no tokens. Rows are encoded independently, and extra columns are
    dropped.
    """
    encoded = bpe.encode(docs, load_word_vocabulary(), with_decoded=True)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

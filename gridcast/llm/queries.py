"""Predefined corpus reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``. Where an
operator returns texts or token ids, reports output their SHA-256 so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import bpe
from gridcast.llm.exact_dedup import find_exact_duplicates, lower_ascii
from gridcast.llm.html_text import extract_text
from gridcast.llm.jaccard_join import JaccardJoin
from gridcast.llm.mixing import schedule_sources
from gridcast.llm.pii import replace_personal_data
from gridcast.llm.quality_classifier import QualityClassifier
from gridcast.llm.quality_rules import assess_quality
from gridcast.llm.substring_dedup import remove_repeated_passages
from gridcast.llm.toxicity import ToxicityClassifier
from gridcast.llm.training import fetch_labelled_sample

WORD_TOKENIZER = "word_bpe_49k.json"

# Anyone with the key can run a dictionary attack on the surrogates. Use a secret key for real data.
DEMONSTRATION_KEY = "gridcast demonstration key"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary with end-of-word markers, by default from ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.load(os.path.join(directory, WORD_TOKENIZER))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding a third of the labels out of training."""
    return _classify(
        spark, data_dir, ToxicityClassifier, "toxic", _id_checksum() % 3 == 1, 0.7
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarise the result for each document."""
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and duplicate group size for each document."""
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    docs = read_table(spark, data_dir).withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, carry=["text_sha256"])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return assess_quality(docs).drop("text", "repeat_spans")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that weights sources by the square root of size."""
    return schedule_sources(read_table(spark, data_dir).select("doc_id", "source"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding a fifth of the labels out of training."""
    return _classify(
        spark, data_dir, QualityClassifier, "quality", _id_checksum() % 5 == 0, 0.3
    )


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: str = DEMONSTRATION_KEY
) -> DataFrame:
    """Replace each document's PII and secrets with surrogates, and count the replacements."""
    docs = replace_personal_data(
        read_table(spark, data_dir).select("doc_id", "text"), key
    )
    return docs.select(
        "doc_id", "text", F.size("surrogates").cast("long").alias("n_replaced")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return JaccardJoin().components(read_table(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "title", "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir), load_word_vocabulary(), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string"))


def _classify(
    spark: SparkSession,
    data_dir: str,
    classifier_cls: type,
    label_col: str,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    """Train a classifier on ``label_col``, excluding held-out rows, and score every document."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    sample = fetch_labelled_sample(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), label_col
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored_df = classifier_cls.fit(sample).score(docs)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)

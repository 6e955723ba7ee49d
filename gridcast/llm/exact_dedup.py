"""Exact deduplication by most-significant-digit (MSD) radix partitioning, without content hashes.

All documents start in one group. Each pass splits every open group by the next bytes of its
documents, the radix *digit*. A group closes when it has one document or no bytes remain, so two
documents share a final group if and only if all their bytes are equal.

Most documents are resolved by the first digit. The digit width grows with each pass, so duplicates
of any length are fully compared in a few passes.
"""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.frames import (
    named,
    select_rows_by_id,
    materialize_and_count,
    text_bytes,
    with_group_aggregates,
)

_DIGIT_GROWTH_FACTOR = 16
_MAX_DIGIT_BYTES = 1 << 28

# Target number of documents per salt value within a group.
_ROWS_PER_SALT = 32
_UNKNOWN_GROUP_SIZE = 1 << 50


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fold_case: bool = True,
    first_digit_bytes: int = 64,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Among identical texts, the one with the largest id is kept. ``fold_case`` ignores ASCII case.
    Null text is treated as empty. Each id is assumed to identify one text: a repeated row counts
    towards ``group_size`` and is repeated in the output. Rows with a null id are kept without
    comparison and get a null ``keep_id``. Columns in ``carry`` pass through and the rest are
    dropped. Empty input gives empty output.
    """
    if first_digit_bytes < 1:
        raise ValueError("first_digit_bytes must be at least 1")
    df = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        F.lit(0).alias("keep_id"),
        F.lit(_UNKNOWN_GROUP_SIZE).alias("group_size"),
        text_bytes(text_col).alias("rest"),
        F.struct(*map(named, carry or [id_col])).alias("carried"),
    )
    null_id_df = df.filter("doc_id IS NULL")
    resolved = [
        null_id_df.selectExpr(
            "doc_id", "doc_id AS keep_id", "1L AS group_size", "carried"
        )
    ]
    pending = df.filter("doc_id IS NOT NULL")
    width = first_digit_bytes
    n_open = 1
    is_open = F.col("is_open")
    while n_open:
        refined, n_open = materialize_and_count(
            _refine_groups(pending, width, fold_case), "radix", is_open
        )
        resolved.append(refined.filter(~is_open).select(*resolved[0].columns))
        pending = refined.filter(is_open)
        width = min(width * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES)
    groups = reduce(DataFrame.unionByName, resolved)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    passthrough_cols = (F.col("carried")[name].alias(name) for name in carry)
    return groups.select("doc_id", "keep_id", "group_size", is_kept, *passthrough_cols)


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fold_case: bool = True,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns.

    If rows share an id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    kept_df = find_exact_duplicates(docs, id_col, text_col, fold_case).filter("kept")
    return select_rows_by_id(docs, kept_df, id_col, text_col)


def _refine_groups(pending: DataFrame, width: int, fold_case: bool) -> DataFrame:
    """Split each group, keyed by its largest id, on the next ``width`` bytes."""
    # Latin-1 maps every byte to a character, so splitting inside a UTF-8 sequence is lossless.
    digit = F.decode(F.substring("rest", 1, width), "ISO-8859-1")
    n_salts = F.ceil(F.col("group_size") / _ROWS_PER_SALT)
    digits = pending.select(
        "doc_id",
        F.col("keep_id").alias("group"),
        (lower_ascii(digit) if fold_case else digit).alias("digit"),
        F.substr("rest", F.lit(width + 1)).alias("rest"),
        F.pmod(F.xxhash64("doc_id"), n_salts).alias("share"),
        "carried",
    )
    aggregated = with_group_aggregates(
        digits,
        ["group", "digit"],
        "share",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, F.lit(1)),
    )
    is_open = (F.col("group_size") > 1) & (F.length("digit") == width)
    remaining_bytes = F.when(is_open, F.col("rest")).alias("rest")
    result_cols = "keep_id", "group_size", is_open.alias("is_open"), remaining_bytes
    return aggregated.select("doc_id", *result_cols, "carried")

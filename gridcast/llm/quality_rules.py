"""Rule-based quality filters that detect repetition with a word-level suffix array.

Suffixes that begin with the same phrase are adjacent in the suffix array and form an interval of
its longest-common-prefix (LCP) array. The deepest interval containing a suffix gives the longest
repeat starting there, which is maximal unless the repeat starting one word earlier contains it.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import (
    Texts,
    TokenizedTexts,
    binary_array,
    sizes_to_offsets,
    list_array,
    list_sums,
    parent_indices,
    run_offsets,
    span_array,
    merge_overlapping_spans,
)
from gridcast.llm.frames import annotate, named

_SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, longest_repeat long, covered_fraction double, "
    "repeat_spans array<struct<start: long, end: long>>"
)

# Number of words compared per vectorised operation.
_COMPARISON_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. Lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of
    them in repeated phrases of length ``phrase_words``. In addition, maximal repeats of at least
    ``passage_words`` may cover at most ``max_covered_fraction`` of the words, and no repeat may be
    longer than ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_repeat_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200


def assess_quality(
    docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each row. Words are split on ASCII whitespace.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``,
    ``base_failed``, ``longest_repeat``, ``covered_fraction`` and ``repeat_spans`` (the covered
    word ranges). All occurrences of a repeat count, including the first and any that overlap.

    Null or empty texts have no words and fail the base rules. Texts are never truncated. Rows are
    evaluated independently, so duplicates get equal results and empty input gives empty output.
    Other columns pass through, including nulls, unless an output column has the same name.
    """
    return annotate(
        docs,
        text_col,
        lambda texts: _compute_quality_metrics(texts, rules),
        _METRICS_SCHEMA,
    )


def drop_low_quality(
    docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns unchanged."""
    wrapped_df = docs.select(named(text_col).alias("text"), F.struct("*").alias("row"))
    return assess_quality(wrapped_df, "text", rules).filter("kept").select("row.*")


def _compute_quality_metrics(texts: Texts, rules: QualityRules) -> dict:
    words = texts.words()
    n_words = np.diff(words.bounds)
    starts, lengths = _find_maximal_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, np.searchsorted(words.bounds, starts, "right") - 1, lengths
    )

    def compute_coverage(min_length: int):
        mask = lengths >= min_length
        span_starts, span_ends = merge_overlapping_spans(
            starts[mask], (starts + lengths)[mask]
        )
        offsets = np.searchsorted(span_starts, words.bounds)
        doc_starts = words.bounds[parent_indices(offsets)]
        spans = list_array(
            span_array(span_starts - doc_starts, span_ends - doc_starts), offsets
        )
        return list_sums(span_ends - span_starts, offsets), spans

    n_repeat_words, _ = compute_coverage(rules.phrase_words)
    n_covered, spans = compute_coverage(rules.passage_words)
    covered_fraction = n_covered / np.maximum(n_words, 1)
    base_failed = n_words < rules.min_words
    base_failed |= 100 * n_repeat_words > rules.max_repeat_percent * n_words
    is_repetitive = covered_fraction > rules.max_covered_fraction
    is_repetitive |= longest_repeat > rules.max_repeat_words
    is_blank = texts.is_blank()
    is_continuation_byte = (texts.data & 0xC0) == 0x80
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))[texts.data]
    return {
        "n_words": n_words,
        "word_chars": np.diff(texts.bounds)
        - list_sums(is_blank | is_continuation_byte, texts.bounds),
        "n_symbols": list_sums(is_symbol, texts.bounds),
        "n_dup_lines": _count_duplicate_lines(texts, is_blank),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(base_failed | is_repetitive),
        "longest_repeat": longest_repeat,
        "covered_fraction": covered_fraction,
        "repeat_spans": spans,
    }


def _count_duplicate_lines(texts: Texts, is_blank: np.ndarray) -> np.ndarray:
    is_newline = texts.data == ord("\n")
    offsets = np.union1d(texts.bounds, np.flatnonzero(is_newline))
    sizes = np.diff(offsets)
    lines = binary_array(
        texts.data[~is_newline],
        sizes_to_offsets(sizes - list_sums(is_newline, offsets)),
    )
    doc_indices = np.searchsorted(texts.bounds, offsets[:-1], "right") - 1
    keys = doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    keys = np.sort(keys[list_sums(is_blank, offsets) < sizes])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _find_maximal_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer repeat."""
    # Documents share no symbols and each ends in a unique sentinel, so one array covers the batch.
    n_documents = len(words.bounds) - 1
    symbols = parent_indices(words.bounds) << 32 | words.ids
    symbols = np.insert(symbols, words.bounds[1:], -1 - np.arange(n_documents))
    suffix_array = _build_suffix_array(symbols)
    lcp = np.append(_build_lcp_array(symbols, suffix_array), 0)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    repeat_lengths = repeat_lengths[symbols >= 0]
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    keys, prefix_length = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][key_order]
        group_offsets = run_offsets(keys[key_order])
        sizes = np.diff(group_offsets)
        rank[suffix_array[tied]] = np.repeat(tied[group_offsets[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[suffix_array[tied]] << 32 | rank[suffix_array[tied] + prefix_length]
        prefix_length *= 2
    return suffix_array


def _build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in the suffix array.

    If both are preceded by the same symbol, the value is one less than that of the suffix one
    position earlier. Only the other pairs are compared, in O(n log n) total time (Kärkkäinen,
    Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    left, right = suffix_array[:-1], suffix_array[1:]
    needs_comparison = (symbols[left] == symbols[right]) & (
        symbols[left - 1] != symbols[right - 1]
    )
    suffixes = right[needs_comparison]
    shifts = left[needs_comparison] - suffixes
    match_ends, width = np.arange(len(symbols)), 2
    while len(suffixes):
        positions = match_ends[suffixes, None] + np.arange(width)
        predecessor_positions = positions + shifts[:, None]
        mismatches = symbols.take(positions, mode="clip") != symbols.take(
            predecessor_positions, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_ends[suffixes] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        suffixes = suffixes[~has_mismatch]
        shifts = shifts[~has_mismatch]
        width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (1 + len(suffixes)))
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array

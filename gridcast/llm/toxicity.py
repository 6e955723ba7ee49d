"""Classify toxicity by comparing a text's compressed size under two zstandard dictionaries.

Words are first hashed to fixed-width codes, so short and long insults carry equal weight and
harmless words that share a substring with them do not match. A second pair of dictionaries uses
only word prefixes, to cover inflected forms that are missing from the labelled data.

Labels are per document, but a toxic document is mostly ordinary prose, so dictionaries trained on
whole documents would differ only by noise. Each dictionary is therefore trained on the documents
of its class, filtered to that class's discriminative words.

Each text is split into windows. A window's *gain* is its compressed size under the ordinary
dictionary minus its size under the toxic one. The counts of windows reaching each gain threshold
are calibrated to a probability on held-out documents.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame

from gridcast.llm.arrays import (
    Texts,
    binary_array,
    sizes_to_offsets,
    distinct_per_list,
    list_sums,
    parent_indices,
    concat_ranges,
)
from gridcast.llm.frames import annotate
from gridcast.llm.training import Calibration, Sample

WINDOW_WORDS = 24

# Word prefix length for each dictionary pair: the whole word (None) or its stem.
WORD_LETTERS = (None, 4)

# In bytes. A word found in only one of the dictionaries changes the gain by two to six bytes.
GAIN_THRESHOLDS = (1, 7)

# Zstandard stores a window uncompressed unless compression saves several bytes, and does not search
# its last bytes for matches. Zero-padding both sides ensures that every match affects the size.
_MARGIN_WORDS = 3

# A word is discriminative if the sample gives _MIN_EVIDENCE nats of evidence that it is
# _LIKELIHOOD_RATIO times more likely in its class. A document's weight is multiplied by
# _UNEXPLAINED_FRACTION for each selected word it contains.
_MIN_EVIDENCE = 4.5
_LIKELIHOOD_RATIO = 200
_UNEXPLAINED_FRACTION = 0.97

_BATCH_BYTES = 1 << 20

# Treat every non-alphanumeric ASCII byte as a word delimiter.
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
_OUTER_PUNCTUATION = "¡¿«»‹›„“”‚‘’…–—"


@dataclass(frozen=True)
class Dictionaries:
    """A pair of zstandard dictionaries for whole words or prefixes of length ``letters``."""

    toxic: bytes
    ordinary: bytes
    letters: int | None

    def window_counts(self, texts: Texts) -> np.ndarray:
        """Count each text's total windows and the windows that reach each gain threshold."""
        codes, offsets = _encode_words(texts, self.letters)
        window_offsets = sizes_to_offsets(-(-np.diff(offsets) // WINDOW_WORDS))
        windows = np.zeros((window_offsets[-1], WINDOW_WORDS), np.uint64)
        windows.ravel()[
            concat_ranges(window_offsets[:-1] * WINDOW_WORDS, np.diff(offsets))
        ] = codes
        windows = np.pad(windows, [(0, 0), (_MARGIN_WORDS, _MARGIN_WORDS)])
        gains = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        counts = [
            list_sums(gains >= threshold, window_offsets)
            for threshold in GAIN_THRESHOLDS
        ]
        return np.column_stack([np.diff(window_offsets), *counts])


@dataclass(frozen=True)
class ToxicityClassifier:
    """Classifier that calibrates the window counts from word and stem dictionaries."""

    dictionaries: tuple[Dictionaries, ...]
    calibration: Calibration

    @classmethod
    def fit(
        cls, sample: Sample, dictionary_bytes: int = 112 << 10
    ) -> "ToxicityClassifier":
        """Train on a sample. If it is empty or single-class, scores are the smoothed class prior."""
        fits = (
            _cross_fit(sample, prefix_len, dictionary_bytes)
            for prefix_len in WORD_LETTERS
        )
        dictionaries, counts = zip(*fits)
        return cls(
            dictionaries, Calibration.fit(_features_from_counts(counts), sample.labels)
        )

    def assess(self, texts: Texts) -> dict[str, np.ndarray]:
        """Return each text's toxicity probability, window count and toxic window count."""
        counts = [pair.window_counts(texts) for pair in self.dictionaries]
        score = self.calibration.probabilities(_features_from_counts(counts))
        return {
            "score": score,
            "n_windows": counts[0][:, 0],
            "n_toxic_windows": counts[0][:, 1],
        }

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, ``n_windows`` and ``n_toxic_windows`` for each row's full text.

        A null or empty text has no windows and is scored from the calibration intercept. Rows are
        scored independently, so duplicates get the same score and empty input produces empty
        output. Other columns pass through, including nulls, unless an output column has the same
        name.
        """
        output_ddl = "score double, n_windows long, n_toxic_windows long"
        return annotate(docs, text_col, self.assess, output_ddl)


def _cross_fit(
    sample: Sample, prefix_len: int | None, size: int
) -> tuple[Dictionaries, np.ndarray]:
    """Return dictionaries trained on the full sample and each text's out-of-fold window counts."""
    vocabulary = _Vocabulary(sample.texts, prefix_len)
    n_texts = len(sample.texts)

    def train(train_mask: np.ndarray) -> Dictionaries:
        toxic = train_mask & sample.labels
        ordinary = train_mask & ~sample.labels
        by_class = vocabulary.excerpts(toxic, ordinary), vocabulary.excerpts(
            ordinary, toxic
        )
        return Dictionaries(
            *(_train_dictionary(excerpts, size) for excerpts in by_class), prefix_len
        )

    counts = np.zeros((n_texts, 1 + len(GAIN_THRESHOLDS)))
    for fold in np.unique(sample.folds):
        holdout_mask = sample.folds == fold
        batches = sample.texts.take(np.flatnonzero(holdout_mask)).batches(_BATCH_BYTES)
        counts[holdout_mask] = np.concatenate(
            [*map(train(~holdout_mask).window_counts, batches)]
        )
    return train(np.ones(n_texts, bool)), counts


class _Vocabulary:
    """Document-term index of the training sample."""

    def __init__(self, texts: Texts, prefix_len: int | None):
        batches = texts.batches(_BATCH_BYTES)
        word_sets = [
            distinct_per_list(*_encode_words(batch, prefix_len)) for batch in batches
        ]
        codes = np.concatenate(
            [np.zeros(0, np.uint64), *(codes for codes, _ in word_sets)]
        )
        self._bounds = sizes_to_offsets(
            [size for _, offsets in word_sets for size in np.diff(offsets)]
        )
        self._codes = np.unique(codes)
        self._words = np.searchsorted(self._codes, codes).astype(np.int32)
        self._holders = parent_indices(self._bounds).astype(np.int32)

    def excerpts(self, is_target: np.ndarray, is_other: np.ndarray) -> list[bytes]:
        """Filter the target class's texts to the words that distinguish it from the other class."""
        keep_mask = (
            np.isin(self._words, self._telling_words(is_target, is_other))
            & is_target[self._holders]
        )
        offsets = sizes_to_offsets(list_sums(keep_mask, self._bounds))
        filtered = binary_array(self._codes[self._words[keep_mask]], offsets)
        return [excerpt for excerpt in filtered.to_pylist() if excerpt]

    def _telling_words(self, is_target: np.ndarray, is_other: np.ndarray) -> list[int]:
        """Select discriminative words greedily, to exclude words that only co-occur with them."""
        prior = (1 + is_target.sum()) / (2 + is_target.sum() + is_other.sum())
        other_weight = math.log(1 + (_LIKELIHOOD_RATIO - 1) * prior)
        target_weight = math.log(_LIKELIHOOD_RATIO) - other_weight
        penalty = other_weight * np.bincount(
            self._words[is_other[self._holders]], minlength=len(self._codes)
        )
        words = self._words[is_target[self._holders]]
        doc_indices = self._holders[is_target[self._holders]]
        evidence = (
            target_weight * np.bincount(words, minlength=len(self._codes)) - penalty
        )
        docs_by_word = {}
        is_candidate = evidence[words] >= _MIN_EVIDENCE
        for word, doc_idx in zip(
            words[is_candidate].tolist(), doc_indices[is_candidate].tolist()
        ):
            docs_by_word.setdefault(word, []).append(doc_idx)

        heap = sorted((-evidence[word], word) for word in docs_by_word)
        doc_weights = np.ones(len(is_target))
        selected_words = []
        while heap:
            cached_priority, word = heapq.heappop(heap)
            current_evidence = (
                target_weight * doc_weights[docs_by_word[word]].sum() - penalty[word]
            )
            if current_evidence >= -cached_priority:
                selected_words.append(word)
                doc_weights[docs_by_word[word]] *= _UNEXPLAINED_FRACTION
            elif current_evidence >= _MIN_EVIDENCE:
                heapq.heappush(heap, (-current_evidence, word))
        return selected_words


def _features_from_counts(counts: Sequence[np.ndarray]) -> np.ndarray:
    """Build log-scaled calibration features from window counts.

    Counts are summed cumulatively across thresholds, so two discriminative words carry the same
    weight whether they fall in one window or two.
    """
    cumulative_counts = (pair_counts[:, 1:].cumsum(axis=1) for pair_counts in counts)
    return np.log1p(np.column_stack([counts[0][:, 0], *cumulative_counts]))


def _encode_words(
    texts: Texts, prefix_len: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 64-bit hash of each word and the per-text offsets."""
    words = Texts(_WORD_BYTES[texts.data], texts.bounds).words()
    casefolded = (
        b" ".join([*words.vocabulary.to_pylist(), b""])
        .decode(errors="replace")
        .casefold()
    )
    tokens = (
        word.strip(_OUTER_PUNCTUATION)[:prefix_len] for word in casefolded.split(" ")
    )
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64)[words.ids],
        words.bounds,
    )


def _train_dictionary(excerpts: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw excerpts if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, excerpts, k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(excerpts)[:size]


def _compressed_sizes(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    """Return compressed sizes that depend only on matches (no literal coding or entropy tables)."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=18,
        window_log=18,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary + b"\n" * 16, zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )

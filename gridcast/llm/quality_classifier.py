"""Text quality classifier using a support vector machine with naive Bayes features (NBSVM).

N-gram indicators are scaled by their log-count ratio between the classes (Wang and Manning,
"Baselines and bigrams", 2012), and a linear model with hinge loss is fitted to them by dual
coordinate descent (Hsieh, Chang, Lin, Keerthi and Sundararajan, 2008).

There are two groups of unigram and bigram features. Word n-grams capture content. Word *shape*
n-grams (case, punctuation, and whether the word ends a repeated phrase) capture style. Any long
text contains most shapes, so shape features encode relative frequency rather than presence.
"""

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gridcast.llm.arrays import (
    Texts,
    TokenizedTexts,
    distinct_per_list,
    parent_indices,
    concat_ranges,
    mix_hash_bits,
)
from gridcast.llm.frames import annotate
from gridcast.llm.training import N_FOLDS, Calibration, Sample

FEATURE_BITS = 21

# A shape n-gram gets one indicator per relative frequency threshold (1/2, 1/4, ...) it reaches.
_SHARE_LEVELS = 6
_BATCH_BYTES = 1 << 20

# One bit flag per character class. Non-ASCII bytes are treated as lowercase letters.
_SMALL, _CAPITAL, _DIGIT, _MARK = 1, 2, 4, 8
_CHARACTER_CLASSES = np.array([_MARK] * 128 + [_SMALL] * 128, np.uint8)
_CHARACTER_CLASSES[ord("a") : ord("z") + 1] = _SMALL
_CHARACTER_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_CHARACTER_CLASSES[ord("0") : ord("9") + 1] = _DIGIT

_FeatureGroup = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityClassifier:
    """A calibrated linear model over ``2 ** FEATURE_BITS`` hashed n-gram features."""

    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        sample: Sample,
        cost: float = 1.0,
        smoothing: float = 1.0,
        tolerance: float = 0.1,
        max_epochs: int = 500,
    ) -> "QualityClassifier":
        """Fit the model to a sample and calibrate it on out-of-fold margins.

        Training stops when no projected gradient exceeds ``tolerance``, and warns if it reaches
        ``max_epochs`` first. With one class or no rows, every text gets the smoothed positive rate.
        """
        rows = _rows(sample.texts)

        def fit_weights(train_mask: np.ndarray) -> np.ndarray:
            train_rows = [rows[i] for i in np.flatnonzero(train_mask)]
            labels = sample.labels[train_mask]
            if labels.all() or not labels.any():
                return np.zeros(1 << FEATURE_BITS, np.float32)
            ratios = _log_count_ratios(train_rows, labels, smoothing)
            scaled_rows = [
                (features, values * ratios[features]) for features, values in train_rows
            ]
            solver_args = cost, tolerance, max_epochs
            weights = dual_coordinate_descent(
                scaled_rows, labels, len(ratios), *solver_args
            )
            return weights * ratios

        margins = np.zeros((len(rows), 1))
        for fold in range(N_FOLDS):
            weights = fit_weights(sample.folds != fold)
            for i in np.flatnonzero(sample.folds == fold):
                margins[i] = weights[rows[i][0]] @ rows[i][1]
        return cls(
            fit_weights(np.ones(len(rows), bool)),
            Calibration.fit(margins, sample.labels),
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        margins = np.zeros(len(texts))
        for features, offsets in _extract_feature_groups(texts):
            sums = np.bincount(
                parent_indices(offsets), self.weights[features], len(texts)
            )
            margins += sums / np.sqrt(np.maximum(np.diff(offsets), 1))
        return self.calibration.probabilities(margins[:, None])

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that each row's full text is high quality.

        Null or empty texts have no n-grams and are scored from the intercept alone. Rows are scored
        independently, so duplicates get equal scores and empty input gives empty output. Other
        columns pass through, including nulls, but an existing ``score`` column is replaced.
        """

        def score_batch(texts: Texts) -> dict[str, np.ndarray]:
            return {"score": self.probabilities(texts)}

        return annotate(docs, text_col, score_batch, "score double")


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float,
    max_epochs: int,
) -> np.ndarray:
    """Minimise ``|w|² / 2 + cost * sum of hinge losses`` over sparse (features, values) rows.

    Each step solves exactly for one row's dual variable. Rows that stay at a bound are removed
    from the active set (shrinking) and rechecked once the others have converged.
    """
    weights = np.zeros(n_features, np.float32)
    duals = [0.0] * len(rows)
    signs = np.where(labels, 1.0, -1.0).tolist()
    squared_norms = [float(values @ values) for _, values in rows]
    all_indices = [i for i, squared_norm in enumerate(squared_norms) if squared_norm]
    rng = np.random.default_rng(0)
    active = all_indices
    for _ in range(max_epochs):
        max_gradient, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            (features, values), dual = rows[i], duals[i]
            gradient = signs[i] * float(weights.take(features) @ values) - 1
            duals[i] = min(max(dual - gradient / squared_norms[i], 0.0), cost)
            if duals[i] != dual:
                np.add.at(weights, features, (duals[i] - dual) * signs[i] * values)
                max_gradient = max(max_gradient, abs(gradient))
                next_active.append(i)
        if max_gradient <= tolerance and active is all_indices:
            return weights
        active = all_indices if max_gradient <= tolerance else next_active
    warnings.warn(
        f"The classifier did not converge in {max_epochs} epochs", stacklevel=2
    )
    return weights


def _log_count_ratios(rows: list, labels: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute each n-gram's log-count ratio of label 1 to label 0, leaving the intercept unscaled.

    Smoothing is proportional to class size, so unseen n-grams favour neither class.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    class_sizes = np.bincount(labels)
    for (features, _), label in zip(rows, labels):
        counts[int(label), features] += 1
    log_rates = np.log(
        counts / class_sizes[:, None].astype(np.float32) + 2 * smoothing / len(labels)
    )
    return np.append(np.float32(1), log_rates[1, 1:] - log_rates[0, 1:])


def _rows(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a sparse (features, values) row per text, with each feature group L2-normalised."""
    rows = []
    for batch in texts.batches(_BATCH_BYTES):
        feature_groups = [
            np.split(features, offsets[1:-1])
            for features, offsets in _extract_feature_groups(batch)
        ]
        for row_groups in zip(*feature_groups):
            sizes = np.array([len(group) for group in row_groups])
            values = np.repeat(np.maximum(sizes, 1).astype(np.float32) ** -0.5, sizes)
            rows.append((np.concatenate(row_groups), values))
    return rows


def _extract_feature_groups(texts: Texts) -> list[_FeatureGroup]:
    """Return the intercept, word and shape feature groups, each with its per-text offsets."""
    words = texts.words()
    hashes = words.hashes()
    doc_indices = parent_indices(words.bounds)
    word_features = distinct_per_list(
        _to_feature_indices(_hash_ngrams(hashes, words)), 2 * words.bounds
    )

    shapes = _to_feature_indices(
        _hash_ngrams(_encode_word_shapes(words, hashes, doc_indices), words)
    )
    keys, counts = np.unique(
        np.repeat(doc_indices, 2) << 32 | shapes, return_counts=True
    )
    frequencies = counts / np.diff(words.bounds)[keys >> 32]
    n_levels = np.maximum(_SHARE_LEVELS + 1 + np.floor(np.log2(frequencies)), 0).astype(
        np.int64
    )
    keys = np.repeat(keys, n_levels)
    levels = concat_ranges(np.zeros_like(n_levels), n_levels)
    shape_features = _to_feature_indices(
        mix_hash_bits((levels << 32 | keys & 0xFFFFFFFF).astype(np.uint64))
    )
    doc_range = np.arange(len(texts) + 1)
    intercept = np.zeros(len(texts), np.int32), doc_range
    return [
        intercept,
        word_features,
        (shape_features, np.searchsorted(keys >> 32, doc_range)),
    ]


def _encode_word_shapes(
    words: TokenizedTexts, hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Encode each word's character classes, trailing punctuation and repeated-trigram flag."""
    vocabulary = Texts.of(words.vocabulary)
    char_classes = _CHARACTER_CLASSES[vocabulary.data]
    first = vocabulary.bounds[:-1]
    last = vocabulary.bounds[1:] - 1
    trailing_punct = np.where(
        char_classes[last] == _MARK, vocabulary.data[last], 0
    ).astype(np.uint64)
    codes = (trailing_punct << 8 | char_classes[first]) << 8 | np.bitwise_or.reduceat(
        char_classes, first
    )

    trigrams = _extend_ngrams(_extend_ngrams(hashes, hashes, words), hashes, words)
    trigram_keys = trigrams + doc_indices.astype(np.uint64)
    _, trigram_ids, occurrences = np.unique(
        trigram_keys, return_inverse=True, return_counts=True
    )
    return codes[words.ids] << 1 | (occurrences[trigram_ids] > 1)


def _hash_ngrams(tokens: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return the interleaved hashes of the unigram and bigram ending at each word."""
    return mix_hash_bits(
        np.column_stack([tokens, _extend_ngrams(tokens, tokens, words)]).ravel()
    )


def _extend_ngrams(
    ngrams: np.ndarray, tokens: np.ndarray, words: TokenizedTexts
) -> np.ndarray:
    """Hash each token with the preceding n-gram, or with a sentinel at the start of a text."""
    prefixes = np.append(np.uint64(1), ngrams)
    prefixes[words.bounds] = 1
    return mix_hash_bits(prefixes[:-1]) + tokens


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to feature indices starting at 1. Index 0 is reserved for the intercept."""
    return np.maximum(hashes >> np.uint64(64 - FEATURE_BITS), 1).astype(np.int32)

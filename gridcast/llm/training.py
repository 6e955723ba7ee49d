"""Shared text classifier utilities: bounded training samples and probability calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import Texts, hash_binary_values
from gridcast.llm.frames import named, text_bytes

N_FOLDS = 4

_RIDGE = 1e-3
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Sample:
    """Untruncated labelled texts in ``N_FOLDS`` folds. Duplicate texts share the same fold."""

    texts: Texts
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, labels: np.ndarray) -> "Sample":
        """Build a sample from byte strings and their boolean labels."""
        return cls(
            Texts.of(texts), labels.astype(bool), hash_binary_values(texts) % N_FOLDS
        )


def fetch_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_docs: int = 20_000,
    max_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Sample:
    """Collect a pseudo-random sample of labelled texts, capped at ``max_docs`` and ``max_bytes``.

    Texts that exceed the remaining byte budget are skipped, never truncated. Null ids and labels
    are dropped, and null texts are treated as empty. Rows are deduplicated by id, keeping the
    minimum text and the maximum label.
    """
    texts = docs.select(
        named(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")
    )
    doc_labels = labels.groupBy(named(id_col).cast("long").alias("id")).agg(
        F.max(named(label_col).cast("boolean")).alias("label")
    )
    sizes = texts.groupBy("id").agg(F.max(F.length("text")).alias("size"))
    candidates = (
        sizes.join(doc_labels.dropna(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .take(max_docs)
    )
    label_by_id, remaining_bytes = {}, max_bytes
    for doc_id, size, label in candidates:
        if size <= remaining_bytes:
            label_by_id[doc_id], remaining_bytes = label, remaining_bytes - size
    ids = docs.sparkSession.createDataFrame(
        pa.table({"id": pa.array(list(label_by_id), pa.int64())})
    )
    sample_df = (
        texts.join(F.broadcast(ids), "id")
        .groupBy("id")
        .agg(F.min("text").alias("text"))
    )
    table = sample_df.toArrow().sort_by("id")
    return Sample.of(
        table["text"], np.array([label_by_id[i] for i in table["id"].to_pylist()])
    )


@dataclass(frozen=True)
class Calibration:
    """Logistic model that maps a few raw features to the probability of label 1."""

    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit with label smoothing to keep the weights finite on separable data (Platt, 1999).

        With no training rows, every predicted probability is 0.5.
        """
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([np.ones(len(labels)), features])

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + _RIDGE / 2 * weights @ weights

        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = cls(weights).probabilities(features)
            hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (targets - probs) - _RIDGE * weights
            )
            while loss(weights + step) > loss(weights):
                step /= 2
            weights = weights + step
            if np.abs(step).max() < 1e-9:
                break
        return cls(weights)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of ``features``."""
        logits = self.weights[0] + (features * self.weights[1:]).sum(axis=1)
        return 0.5 + 0.5 * np.tanh(logits / 2)

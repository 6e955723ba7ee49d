"""Classifiers that predict the next hour's leader directly from the wide table.

The leader is the argmax of several sums, which is what multinomial logistic regression models.
A decision stump is also fitted as a baseline, and is used instead if it has higher training
accuracy.
"""

import logging
import operator
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.clock import add_hours
from gridcast.functions.seasons import encode_cyclical
from gridcast.operators import time_ordered_window, cumulative_frame, unbounded_frame
from gridcast.operators.ordering import TRAIN
from gridcast.operators.ranking import SCORE_DECIMALS
from gridcast.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


class _Candidate(NamedTuple):
    n_right: int
    predictions: DataFrame


def classify_next_leader(
    wide_df: DataFrame,
    leaders: DataFrame,
    feature_cols: Sequence[str],
    max_iterations: int = 200,
) -> DataFrame:
    """Label rows with the next hour's leader, fit on the training split, and predict all rows.

    ``predicted`` is always a label seen in training, or null if there is no training data.
    Logs a warning if the regression has not converged after ``max_iterations``.
    """
    # Round so that floating-point noise in the sums between runs cannot create new thresholds.
    values = F.array(*(F.round(name, SCORE_DECIMALS) for name in feature_cols)).alias(
        "values"
    )
    next_leaders = leaders.select(
        add_hours("ts", -1).alias("ts"), F.col("target").alias("label")
    )
    rows = materialize(
        wide_df.select("ts", "split", values).join(next_leaders, "ts"), "labelled-hours"
    )

    labels = sorted(
        row.label
        for row in _filter_train_rows(rows).select("label").distinct().collect()
    )
    if len(labels) < 2:
        predictions = rows.withColumn("predicted", F.lit(labels[0] if labels else None))
    else:
        candidates = run_concurrently(
            rows.sparkSession,
            partial(_fit_logistic_regression, rows, labels, max_iterations),
            partial(_fit_decision_stump, rows, labels),
        )
        predictions = max(candidates, key=operator.attrgetter("n_right")).predictions
    return predictions.select("ts", "split", "label", F.col("predicted").cast("long"))


def _filter_train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == TRAIN)


def _fit_logistic_regression(
    rows: DataFrame, labels: list[int], max_iterations: int
) -> _Candidate:
    """Fit with MLlib but score in SQL: the model holds the session, which may not serialise."""
    features = F.concat(
        "values", F.array(*encode_cyclical("hour", F.hour("ts"), 24).values())
    )
    train_df = _filter_train_rows(rows).select(
        array_to_vector(features).alias("features"),
        (F.array_position(F.lit(labels), F.col("label")) - 1).alias("label"),
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=max_iterations
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The leader regression did not converge in %d iterations", max_iterations
        )

    def compute_logit(weights: np.ndarray, intercept: float) -> Column:
        terms = F.zip_with(
            features, F.lit(weights), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(float(intercept)), lambda acc, term: acc + term)

    scores = F.array(
        *map(compute_logit, model.coefficientMatrix.toArray(), model.interceptVector)
    )
    argmax = F.array_position("scores", F.array_max("scores")).cast("int")
    scored = rows.withColumn("scores", scores).withColumn(
        "predicted", F.lit(labels)[argmax - 1]
    )
    return _Candidate(
        _filter_train_rows(scored).filter("predicted = label").count(), scored
    )


def _fit_decision_stump(rows: DataFrame, labels: list[int]) -> _Candidate:
    """Find the best split over all features and thresholds using cumulative label counts."""
    label_counts = {
        f"n_{index}": F.count_if(F.col("label") == k) for index, k in enumerate(labels)
    }
    threshold_window = time_ordered_window(["column"], "threshold")
    below = [
        F.sum(name).over(cumulative_frame(threshold_window)) for name in label_counts
    ]
    total = [
        F.sum(name).over(unbounded_frame(threshold_window)) for name in label_counts
    ]
    best_split = (
        _filter_train_rows(rows)
        .select("label", F.posexplode("values").alias("column", "threshold"))
        .groupBy("column", "threshold")
        .agg(*(count.alias(name) for name, count in label_counts.items()))
        .withColumns(
            {
                "below": F.array(*below),
                "above": F.array(*map(operator.sub, total, below)),
            }
        )
        .withColumn("n_right", F.array_max("below") + F.array_max("above"))
        .orderBy(F.desc("n_right"), "column", "threshold")
        .first()
    )
    left, right = (
        labels[counts.index(max(counts))]
        for counts in (best_split.below, best_split.above)
    )
    predicted = F.when(
        F.col("values")[best_split.column] <= best_split.threshold, left
    ).otherwise(right)
    return _Candidate(best_split.n_right, rows.withColumn("predicted", predicted))

"""Test the toxicity and quality classifiers: held-out accuracy, solvers and edge cases."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm.quality_classifier import QualityClassifier, dual_coordinate_descent
from gridcast.llm.toxicity import ToxicityClassifier
from gridcast.llm.training import Calibration, Sample, fetch_labelled_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    word,
)

# Made-up insults.
TOXIC_WORDS = ["grobnik", "snarf", "twerpish", "ümbug", "zog"]


def insulting(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80 + seed % 200).split()
    for _ in range(3):
        toxic_word = rng.choice([str.upper, str.title, str.lower])(
            rng.choice(TOXIC_WORDS)
        )
        words.insert(rng.randrange(len(words)), toxic_word + rng.choice(["", "!", ","]))
    return " ".join(words)


def junk(seed):
    words = generate_text(seed, 80 + seed % 200).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:9] * 12)][
        seed % 3
    ]


def generate_labelled_texts(classifier, seeds):
    """Generate texts and labels. Every fourth text is toxic (label 1) or low quality (label 0)."""
    make_bad_text = insulting if classifier is ToxicityClassifier else junk
    texts = [
        generate_text(seed, 80 + seed % 200) if seed % 4 else make_bad_text(seed)
        for seed in seeds
    ]
    return texts, np.array(
        [(seed % 4 == 0) == (make_bad_text is insulting) for seed in seeds]
    )


def make_sample(texts, labels):
    return Sample.of(pa.array(texts, pa.binary()), np.array(labels))


@pytest.fixture(scope="module", params=[ToxicityClassifier, QualityClassifier])
def model(request):
    return request.param.fit(
        make_sample(*generate_labelled_texts(request.param, range(400)))
    )


def test_classifies_held_out_texts(spark, model):
    texts, labels = generate_labelled_texts(type(model), range(1000, 1200))
    scored = collect_by_doc_id(model.score(documents(spark, texts)))
    assert (
        np.mean([(scored[n].score > 0.5) == label for n, label in enumerate(labels)])
        >= 0.98
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
    existing_scores = ["mine"] * 2 * len(EDGE_CASE_TEXTS)
    rows = model.score(
        documents(spark, EDGE_CASE_TEXTS * 2, ids, score=existing_scores)
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert (
        len({(row.text or "", row.score) for row in rows}) == len(EDGE_CASE_TEXTS) - 1
    )
    assert model.score(documents(spark, [])).collect() == []


def test_detects_toxic_word_at_end_of_long_text(spark):
    model = ToxicityClassifier.fit(
        make_sample(*generate_labelled_texts(ToxicityClassifier, range(400)))
    )
    long_text = " ".join(f"w{i}" for i in range(200_000))
    scored = collect_by_doc_id(
        model.score(documents(spark, [long_text, f"{long_text} Zog!"]))
    )
    assert (scored[0].n_toxic_windows, scored[1].n_toxic_windows) == (0, 1)
    assert scored[1].score > scored[0].score


def test_detects_unseen_inflections_of_toxic_words(spark):
    def generate_inflected_texts(seeds):
        texts, labels = generate_labelled_texts(ToxicityClassifier, seeds)
        pattern = re.compile("|".join(TOXIC_WORDS), re.IGNORECASE)
        return [
            pattern.sub(rf"\g<0>s{word(n)}", text) for n, text in zip(seeds, texts)
        ], labels

    model = ToxicityClassifier.fit(make_sample(*generate_inflected_texts(range(400))))
    texts, labels = generate_inflected_texts(range(1000, 1200))
    scored = collect_by_doc_id(model.score(documents(spark, texts)))
    assert (
        np.mean([(scored[n].score >= 0.7) == label for n, label in enumerate(labels)])
        >= 0.98
    )


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([True] * 8, 0.9), ([False] * 8, 0.1)]
)
def test_single_class_or_empty_sample_predicts_smoothed_prior(
    spark, classifier, labels, share
):
    model = classifier.fit(
        make_sample([generate_text(n, 50) for n in range(len(labels))], labels)
    )
    (row,) = model.score(documents(spark, [generate_text(99, 50)])).collect()
    assert row.score == pytest.approx(share, abs=0.02)


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 5)).astype(np.float32)
    labels = points[:, 0] + rng.normal(size=200) > 0
    rows = [(np.arange(5), point) for point in points]
    weights = dual_coordinate_descent(
        rows, labels, 5, cost=0.5, tolerance=1e-4, max_epochs=50_000
    )

    def loss(w):
        return (
            w @ w / 2
            + 0.5 * np.maximum(0, 1 - np.where(labels, 1, -1) * (points @ w)).sum()
        )

    assert all(
        loss(weights + step) > loss(weights) for step in rng.normal(0, 0.01, (500, 5))
    )
    with pytest.warns(UserWarning, match="did not converge"):
        dual_coordinate_descent(rows, labels, 5, cost=0.5, tolerance=1e-4, max_epochs=1)


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * features[:, 0]))
    assert Calibration.fit(features, labels).weights == pytest.approx([-1, 2], abs=0.1)


def test_sample_respects_limits_without_truncating_texts(spark):
    texts = [
        None,
        "x" * 5000,
        *(generate_text(n, 10) for n in range(2, 40)),
        generate_text(2, 10),
        "no id",
    ]
    docs = documents(spark, texts, [*range(40), 2, None])
    label_rows = [(n, n % 2 if n != 3 else None) for n in range(30)] + [
        (2, 0),
        (None, 1),
        (99, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    sample = fetch_labelled_sample(docs, labels, "label", max_bytes=4000)
    expected_ids = [0, 2, *range(4, 30)]
    assert list(sample.texts) == [(texts[n] or "").encode() for n in expected_ids]
    assert sample.labels.tolist() == [n % 2 == 1 for n in expected_ids]
    assert len(fetch_labelled_sample(docs, labels, "label", max_docs=7).texts) == 7
    assert len(fetch_labelled_sample(docs.limit(0), labels, "label").texts) == 0

"""Test the one-vs-rest classifier on synthetic labelled token lists."""

import numpy as np
import pytest

from forgepulse.text.classifier import NUM_HASH_BUCKETS
from forgepulse.text.one_vs_rest import PENALTY, fit_one_vs_rest, with_predictions
from tests.support import rows

LABELS = ["ask", "blame", "praise", "tell"]
WORDS = [f"w{n}" for n in range(20)]
SCHEMA = "id int, tokens array<string>, label string, weight int, withheld boolean, calibrates boolean"


@pytest.fixture(scope="module")
def examples():
    """Generate examples where each class has five higher-probability words, but the classes still overlap."""
    rng, samples = np.random.default_rng(3), []
    for n in range(3000):
        label_index = rng.integers(len(LABELS))
        word_probs = np.where(np.arange(len(WORDS)) // 5 == label_index, 0.125, 0.025)
        tokens = rng.choice(WORDS, rng.integers(0, 9), p=word_probs).tolist()
        samples.append(
            (n, tokens, LABELS[label_index], 1 + n % 2, n % 5 == 0, n % 5 == 1)
        )
    return samples


@pytest.fixture(scope="module")
def models(spark, examples):
    return fit_one_vs_rest(
        spark.createDataFrame(examples, SCHEMA).coalesce(1), tolerance=1e-8
    )


def fit_reference_regressions(examples, train_mask):
    """Fit with Newton's method on a dense matrix; return word-by-class coefficients with intercepts in the last row."""
    counts = np.array(
        [[tokens.count(word) for word in WORDS] for _, tokens, *_ in examples]
    )
    tfidf = counts * np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))
    features = np.c_[
        tfidf / np.maximum(np.linalg.norm(tfidf, axis=1), 1e-30)[:, None],
        np.ones(len(counts)),
    ]
    weights = np.array([example[3] for example in examples])
    weights = weights / weights.mean() * train_mask
    l2_penalty = np.diag([PENALTY] * len(WORDS) + [0])
    coefficients = np.zeros((len(LABELS), len(WORDS) + 1))
    for label, coef in zip(LABELS, coefficients):
        y_true = np.array([example[2] == label for example in examples])
        for _ in range(20):
            y_prob = 1 / (1 + np.exp(-features @ coef))
            hessian = (
                features.T * (weights * y_prob * (1 - y_prob)) @ features + l2_penalty
            )
            coef -= np.linalg.solve(
                hessian, features.T @ (weights * (y_prob - y_true)) + l2_penalty @ coef
            )
    return coefficients.T


def test_coefficients_match_dense_newton_reference(spark, examples, models):
    hashes = (
        spark.range(1)
        .selectExpr(*[f"pmod(hash('{word}'), {NUM_HASH_BUCKETS})" for word in WORDS])
        .first()
    )
    indices = [*np.searchsorted(models[0].hashes, hashes), -1]
    is_training = np.array(
        [not (is_test or is_calibration) for *_, is_test, is_calibration in examples]
    )
    for model, train_mask in zip(models, [1, is_training]):
        assert np.allclose(
            model.weights[indices],
            fit_reference_regressions(examples, train_mask),
            atol=0.01,
        )


def test_evaluation_model_is_independent_of_partitioning_and_holdout_labels(
    spark, examples, models
):
    relabelled = [
        (*example[:2], "ask" if example[4] else example[2], *example[3:])
        for example in reversed(examples)
    ]
    final_model, eval_model = fit_one_vs_rest(
        spark.createDataFrame(relabelled, SCHEMA).coalesce(3), tolerance=1e-8
    )
    assert all(
        np.array_equal(values, getattr(models[1], name))
        for name, values in vars(eval_model).items()
    )
    assert not np.allclose(final_model.weights, models[0].weights, atol=0.1)


def test_prediction_confidence_is_calibrated(spark, examples, models):
    predictions_df = with_predictions(
        spark.createDataFrame(examples, SCHEMA).filter("withheld"), models[1]
    )
    confidence, is_correct = np.array(
        rows(predictions_df, "confidence", "double(predicted = label)")
    ).T
    lower_half, upper_half = np.array_split(confidence.argsort(), 2)
    assert is_correct[upper_half].mean() > is_correct[lower_half].mean() + 0.2
    assert all(
        abs(confidence[half].mean() - is_correct[half].mean()) < 0.07
        for half in (lower_half, upper_half)
    )


def test_out_of_vocabulary_tokens_are_ignored(spark, models):
    tokens_df = spark.createDataFrame(
        [(None,), ([],), (["unheard"],)], "tokens array<string>"
    )
    predictions = rows(
        with_predictions(tokens_df, models[0]), "predicted", "confidence"
    )
    assert predictions == [predictions[0]] * 3 and predictions[0][1] < 0.35

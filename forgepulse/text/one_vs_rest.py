"""One-vs-rest logistic regression for multiclass classification on TF-IDF token vectors.

Each binary regression separates one class from the rest, so the scores neither sum to one nor share a scale.
A small softmax regression calibrates them into probabilities. It is fitted on held-out examples, where the binary
regressions are as confident as they would be on new text.

The regressions of all classes, for both the final and the evaluation model, share the same passes over the data.
All sums are exact, so the same examples produce the same model regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
)

from forgepulse.functions.columns import once
from forgepulse.operators.descent import (
    minimise_batched,
    quantize,
    sum_by_group,
    sum_over_batches,
)
from forgepulse.session import cached, run_concurrently, register_pickle_by_value, stage
from forgepulse.sources.arrays import load_arrays, save_arrays
from forgepulse.sources.store import Store
from forgepulse.text.classifier import (
    MIN_EXAMPLES_PER_TOKEN,
    TokenClassifier,
    build_accuracy_report,
    hash_tokens,
)

register_pickle_by_value(__name__)

# L2 regularisation strength (Gaussian prior), in units of examples, for the token and calibration coefficients.
PENALTY = 1.0
CALIBRATION_PENALTY = 0.5

# Training stops after MAX_PASSES passes, or once a pass's relative decrease in loss is below TOLERANCE.
MAX_PASSES = 50
TOLERANCE = 1e-3


@dataclass(frozen=True)
class OneVsRest:
    """A fitted model with sorted ``labels`` and token ``hashes``, and each hash's IDF in ``rarities``.

    ``weights`` has one column per label, one row per hash, and a final row of intercepts. ``calibration`` has the
    same layout, with one row per class score instead of per hash.
    """

    labels: np.ndarray
    hashes: np.ndarray
    rarities: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def probabilities(self, hashes: pa.Array) -> np.ndarray:
        """Return the probability of each label for each list of token hashes."""
        return _softmax(
            _compute_calibration_features(
                _build_tfidf_vectors(hashes, self.hashes, self.rarities), self.weights
            ),
            self.calibration,
        )


def train_one_vs_rest(store: Store, name: str, examples: DataFrame) -> OneVsRest | None:
    """Train on all rows of ``tokens``, ``label`` and integer ``weight``, save the model, and report holdout metrics.

    Writes the evaluation model's accuracy and mean confidence on the ``withheld`` examples to
    ``model_quality/<name>``, alongside a Naive Bayes baseline. Without an evaluation model, the holdout set is
    treated as empty. Returns None if there are no examples.
    """
    examples = stage(examples)
    (final_model, eval_model), bayes_model = run_concurrently(
        store.spark,
        lambda: fit_one_vs_rest(examples),
        lambda: TokenClassifier.fit(examples.filter("NOT withheld")),
    )
    with store.publishing(f"models/{name}") as model_dir:
        save_arrays(model_dir, **(vars(final_model) if final_model else {}))
    baseline = bayes_model.predict(
        examples.filter("withheld" if eval_model else "false")
    )
    baseline = baseline.withColumnsRenamed(
        {"predicted": "by_bayes", "confidence": "bayes_confidence"}
    )
    predictions = with_predictions(baseline, eval_model)
    metrics = build_accuracy_report(
        predictions, "confidence", "bayes_confidence", bayes_accuracy=col("by_bayes")
    )
    store.write(f"model_quality/{name}", metrics)
    return final_model


def load_one_vs_rest(store: Store, name: str) -> OneVsRest | None:
    """Load the latest model saved under ``name``; return None if it is missing or had no training examples."""
    arrays = (
        load_arrays(store.published(f"models/{name}"))
        if store.has_written(f"models/{name}")
        else None
    )
    return OneVsRest(**arrays) if arrays else None


def fit_one_vs_rest(
    examples: DataFrame, tolerance: float = TOLERANCE
) -> tuple[OneVsRest | None, OneVsRest | None]:
    """Fit the final and evaluation models. ``examples`` is scanned several times, so stage it if it is expensive.

    The evaluation model trains on the labels of examples marked neither ``withheld`` nor ``calibrates``.
    The final model reuses its calibration. If any class has too few examples to split, there is no evaluation model,
    and the final model is calibrated on its own training data.
    """
    split = expr(
        "CASE WHEN withheld THEN 'tests' WHEN calibrates THEN 'calibrates' ELSE 'teaches' END"
    )
    examples = examples.select(
        "label", "weight", split.alias("role"), hash_tokens().alias("hashes")
    )
    split_stats = examples.groupBy("label", "role").agg(
        count("*").alias("n"), F.sum("weight").alias("weight")
    )
    vocab = (
        examples.select(explode(array_distinct("hashes")).alias("hash"))
        .groupBy("hash")
        .count()
    )
    vocab = vocab.filter(col("count") >= MIN_EXAMPLES_PER_TOKEN)
    split_stats, vocab = run_concurrently(
        examples.sparkSession,
        split_stats.collect,
        lambda: vocab.toArrow().sort_by("hash"),
    )
    if not split_stats:
        return None, None
    labels = sorted({row.label for row in split_stats})
    has_eval_model = len(labels) > 1 and sum(
        row.role != "tests" for row in split_stats
    ) == 2 * len(labels)
    hashes = vocab["hash"].to_numpy()
    doc_freqs = vocab["count"].to_numpy()
    n_examples = sum(row.n for row in split_stats)
    idf = np.log((n_examples + 1) / (doc_freqs + 1))
    broadcast_vocab = examples.sparkSession.sparkContext.broadcast((hashes, idf))

    @arrow_udf("array<struct<place: int, value: double>>")
    def to_tfidf(token_hashes: pa.Array) -> pa.Array:
        return _build_tfidf_vectors(token_hashes, *broadcast_vocab.value)

    dataset = examples.select(
        "role",
        (array_position(lit(labels), col("label")) - 1).alias("class"),
        (col("weight") * (n_examples / sum(row.weight for row in split_stats))).alias(
            "weight"
        ),
        to_tfidf("hashes").alias("vector"),
    )
    # Vectors have unit L2 norm, so after rescaling this approximates each token's sum of squared values.
    squared_sums = doc_freqs * idf**2
    curvature = np.r_[
        squared_sums * n_examples / max(squared_sums.sum(), 1) / 4 + PENALTY,
        n_examples / 4,
    ]
    with cached(dataset):
        model_weights = _fit_logistic_regressions(
            dataset, len(labels), has_eval_model, curvature, tolerance
        )
        calibration = _calibrate(
            dataset.filter("role = 'calibrates'") if has_eval_model else dataset,
            model_weights[-1],
            tolerance,
        )
    models = [
        OneVsRest(np.array(labels, str), hashes, idf, weights, calibration)
        for weights in model_weights
    ]
    return models[0], models[1] if has_eval_model else None


def with_predictions(df: DataFrame, model: OneVsRest | None) -> DataFrame:
    """Add the most likely label for ``tokens`` as ``predicted``, and its probability as ``confidence``.

    Ties resolve to the first label. Without a model, the label is null and the confidence is 1.
    """
    if not model:
        return TokenClassifier(None).predict(df)
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("struct<predicted: string, confidence: double>")
    def predict(hashes: pa.Array) -> pa.Array:
        local_model = OneVsRest(**broadcast_model.value)
        probabilities = local_model.probabilities(hashes)
        predicted = pa.array(
            local_model.labels[probabilities.argmax(axis=1)], pa.string()
        )
        return pa.record_batch(
            {"predicted": predicted, "confidence": probabilities.max(axis=1)}
        ).to_struct_array()

    return df.withColumn("_guess", once(predict(hash_tokens()))).select(
        *df.columns, "_guess.*"
    )


def _fit_logistic_regressions(
    dataset: DataFrame,
    n_classes: int,
    has_eval_model: bool,
    curvature: np.ndarray,
    tolerance: float,
) -> list[np.ndarray]:
    """Return the weights of the final and optional evaluation models, fitted together as columns of one matrix."""
    n_models = 1 + has_eval_model
    n_features = len(curvature)
    target_class = np.tile(np.arange(n_classes), n_models)
    is_final = np.arange(n_models * n_classes) < n_classes
    l2_penalty = np.r_[np.full(n_features - 1, PENALTY), 0]

    def compute_losses_and_gradients(
        batch: pa.RecordBatch, weights: np.ndarray
    ) -> np.ndarray:
        is_train = batch["role"].to_numpy(zero_copy_only=False) == "teaches"
        sample_weights = batch["weight"].to_numpy()[:, None] * (
            is_train[:, None] | is_final
        )
        is_positive = batch["class"].to_numpy()[:, None] == target_class
        margins = _compute_margins(batch["vector"], weights)
        losses = quantize(
            sample_weights * (np.logaddexp(0, margins) - is_positive * margins)
        ).sum(axis=0)
        errors, (rows, cols, values) = sample_weights * (
            _sigmoid(margins) - is_positive
        ), _to_coo_entries(batch["vector"])
        return np.vstack(
            [losses, sum_by_group(cols, quantize(errors[rows] * values), n_features)]
        ).ravel()

    def evaluate_objectives(coefs: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        broadcast_weights = dataset.sparkSession.sparkContext.broadcast(coefs.T)
        totals = sum_over_batches(
            dataset,
            lambda batch: compute_losses_and_gradients(batch, broadcast_weights.value),
            coefs.size + len(coefs),
        )
        broadcast_weights.unpersist()
        for coef, total in zip(coefs, totals.reshape(-1, len(coefs)).T):
            yield total[0] + l2_penalty @ coef**2 / 2, total[1:] + l2_penalty * coef

    fitted_coefs = minimise_batched(
        evaluate_objectives,
        np.tile(curvature, (n_models * n_classes, 1)),
        MAX_PASSES,
        tolerance,
    )
    return np.hsplit(fitted_coefs.T, n_models)


def _calibrate(dataset: DataFrame, weights: np.ndarray, tolerance: float) -> np.ndarray:
    """Fit a softmax regression on the class scores. It is small enough for Newton's method, which needs few passes."""
    broadcast_weights = dataset.sparkSession.sparkContext.broadcast(weights)
    one_hot = np.eye(weights.shape[1])
    coef = np.zeros((len(one_hot) + 1, len(one_hot)))

    def compute_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        """Return, for each feature's row of coefficients, its gradient followed by its rows of the Hessian."""
        features = _compute_calibration_features(
            batch["vector"], broadcast_weights.value
        )
        sample_weights = batch["weight"].to_numpy()[:, None]
        probabilities = _softmax(features, coef)
        errors = probabilities - one_hot[batch["class"].to_numpy()]
        jacobians = probabilities[:, :, None] * (one_hot - probabilities[:, None])
        hessian_terms = (jacobians[:, :, None] * features[:, None, :, None]).reshape(
            len(batch), -1
        )
        terms = np.hstack([errors, hessian_terms]) * sample_weights
        return np.concatenate(
            [quantize(terms * feature[:, None]).sum(axis=0) for feature in features.T]
        )

    total_improvement = 0.0
    for _ in range(MAX_PASSES):
        totals = sum_over_batches(
            dataset, compute_derivatives, coef.size * (1 + coef.size)
        ).reshape(len(coef), -1)
        gradient = (totals[:, : len(one_hot)] + CALIBRATION_PENALTY * coef).ravel()
        hessian = totals[:, len(one_hot) :].reshape(
            coef.size, -1
        ) + CALIBRATION_PENALTY * np.eye(coef.size)
        step = np.linalg.solve(hessian, gradient)
        coef, total_improvement = (
            coef - step.reshape(coef.shape),
            total_improvement + gradient @ step,
        )
        if gradient @ step <= tolerance * total_improvement:
            break
    return coef


def _build_tfidf_vectors(
    hashes: pa.Array, vocab: np.ndarray, idf: np.ndarray
) -> pa.Array:
    """Build an L2-normalised TF-IDF vector over ``vocab`` for each hash list, with a trailing 1 for the intercept."""
    flat_hashes = hashes.flatten().to_numpy()
    rows = hashes.value_parent_indices().to_numpy()
    in_vocab = np.isin(flat_hashes, vocab)
    n_features = len(vocab) + 1
    flat_indices = rows[in_vocab] * n_features + np.searchsorted(
        vocab, flat_hashes[in_vocab]
    )
    flat_indices, counts = np.unique(
        np.r_[flat_indices, np.arange(len(hashes)) * n_features + len(vocab)],
        return_counts=True,
    )
    rows, cols = np.divmod(flat_indices, n_features)
    values = counts * np.r_[idf, 0][cols]
    norms = np.sqrt(np.bincount(rows, values**2, len(hashes)))
    values = np.where(
        cols == len(vocab), 1, values / np.where(norms > 0, norms, 1)[rows]
    )
    entries = pa.record_batch(
        {"place": cols.astype(np.int32), "value": values}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(hashes) + 1)), entries
    )


def _to_coo_entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries in COO format: row indices, column indices, and values as a column vector."""
    entries = vectors.flatten()
    rows = vectors.value_parent_indices().to_numpy()
    return (
        rows,
        entries.field("place").to_numpy(),
        entries.field("value").to_numpy()[:, None],
    )


def _compute_margins(vectors: pa.Array, weights: np.ndarray) -> np.ndarray:
    rows, cols, values = _to_coo_entries(vectors)
    return sum_by_group(rows, weights[cols] * values, len(vectors))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _compute_calibration_features(vectors: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each class's sigmoid score minus the uniform probability, with a trailing 1 for the intercept."""
    return np.c_[
        _sigmoid(_compute_margins(vectors, weights)) - 1 / weights.shape[1],
        np.ones(len(vectors)),
    ]


def _softmax(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Avoid matrix multiplication so that floating-point rounding does not depend on a row's position in the batch.
    logits = (inputs[:, :, None] * weights).sum(axis=1)
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

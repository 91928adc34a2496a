"""A linear-chain conditional random field (CRF; Lafferty, McCallum and Pereira, 2001) over rows of tokens.

A row's emission score for a label is the sum of its token weights, and each pair of consecutive labels adds a
transition score. Training maximises the likelihood of the labelled sequences. In each pass, tasks run the
forward-backward algorithm on bounded slices of those sequences and return only the summed gradient to the driver.
Prediction decodes the highest-scoring label sequence for each chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    explode,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from forgepulse.operators.best_paths import with_best_states
from forgepulse.operators.descent import (
    minimise,
    quantize,
    sum_by_group,
    sum_over_batches,
)
from forgepulse.session import cached, register_pickle_by_value, stage
from forgepulse.text.classifier import MIN_EXAMPLES_PER_TOKEN, NUM_HASH_BUCKETS

register_pickle_by_value(__name__)

# Chains are split into slices of this many rows for training. Transitions across slice boundaries are ignored.
TRAINING_SLICE_SIZE = 1024

# Bias feature added to every row. Its weights are the per-label intercepts.
_BIAS_HASH = -1


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: sorted ``labels`` and token ``hashes``, ``weights`` by hash and label, and label ``transitions``.

    All values are quantized so that sums are exact regardless of summation order.
    """

    labels: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, hashes: pa.Array) -> np.ndarray:
        """Return the per-label emission scores for each list of token hashes."""
        row_indices, feature_indices = self._features(hashes)
        return sum_by_group(row_indices, self.weights[feature_indices], len(hashes))

    def loss_and_gradient(self, sequences: pa.Array) -> np.ndarray:
        """Return a flat array of the negative log-likelihood followed by the weight and transition gradients."""
        steps = sequences.flatten()
        n_labels = len(self.labels)
        targets = np.searchsorted(
            self.labels, steps.field("label").to_numpy(zero_copy_only=False).astype(str)
        )
        has_prev = np.diff(steps.field("position").to_numpy(), prepend=0) == 1
        has_prev &= (
            np.diff(sequences.value_parent_indices().to_numpy(), prepend=-1) == 0
        )
        scores = self.scores(steps.field("hashes"))
        log_z_terms, label_grad, transition_grad = _forward_backward(
            scores, self.transitions, has_prev
        )

        prev_targets = np.roll(targets, 1)
        all_rows = np.arange(len(targets))
        loss = quantize(
            log_z_terms
            - scores[all_rows, targets]
            - has_prev * self.transitions[prev_targets, targets]
        ).sum()
        label_grad[all_rows, targets] -= 1
        transition_grad -= np.bincount(
            prev_targets * n_labels + targets, has_prev, n_labels * n_labels
        ).reshape(n_labels, n_labels)
        row_indices, feature_indices = self._features(steps.field("hashes"))
        return np.r_[
            loss,
            sum_by_group(
                feature_indices, quantize(label_grad)[row_indices], len(self.hashes)
            ).ravel(),
            transition_grad.ravel(),
        ]

    def _features(self, hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and feature index of each in-vocabulary token."""
        flat_hashes = hashes.flatten().to_numpy()
        row_indices = hashes.value_parent_indices().to_numpy()
        feature_indices = np.minimum(
            np.searchsorted(self.hashes, flat_hashes), len(self.hashes) - 1
        )
        is_known = self.hashes[feature_indices] == flat_hashes
        return row_indices[is_known], feature_indices[is_known]


def fit_chain_model(
    df: DataFrame,
    chain_key: Sequence[str],
    l2_penalty: float = 3.0,
    passes: int = 40,
    tolerance: float = 0.003,
) -> ChainModel:
    """Fit a CRF on the ``position``, ``tokens`` and ``label`` columns. An unlabelled row splits its chain.

    ``l2_penalty`` is the precision of the Gaussian prior on all parameters. ``passes`` and ``tolerance`` are the
    stopping criteria.
    """
    examples = df.filter("label IS NOT NULL").select(
        *chain_key, "position", "label", _hashes().alias("hashes")
    )
    sequence_col = sort_array(
        collect_list(struct("position", "label", "hashes"))
    ).alias("run")
    sequences = stage(
        examples.groupBy(*chain_key, expr(f"position DIV {TRAINING_SLICE_SIZE}"))
        .agg(sequence_col)
        .select("run")
    )
    examples = sequences.select(inline("run"))
    labels = np.array(
        sorted(label for (label,) in examples.select("label").distinct().collect()), str
    )
    hash_counts = (
        examples.select(explode("hashes").alias("hash")).groupBy("hash").count()
    )
    hash_counts = (
        hash_counts.filter(f"count >= {MIN_EXAMPLES_PER_TOKEN} OR hash = {_BIAS_HASH}")
        .toArrow()
        .sort_by("hash")
    )
    hashes = hash_counts["hash"].to_numpy()
    counts = hash_counts["count"].to_numpy()
    if not len(labels):
        return ChainModel(labels, hashes, np.zeros((0, 0)), np.zeros((0, 0)))

    def unpack_params(params: np.ndarray) -> list[np.ndarray]:
        return [
            labels,
            hashes,
            *np.split(quantize(params).reshape(-1, len(labels)), [len(hashes)]),
        ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        broadcast_model = df.sparkSession.sparkContext.broadcast(unpack_params(params))
        total = sum_over_batches(
            sequences,
            lambda batch: ChainModel(*broadcast_model.value).loss_and_gradient(
                batch["run"]
            ),
            1 + len(params),
        )
        broadcast_model.unpersist()
        return (
            total[0] + l2_penalty / 2 * (params @ params),
            total[1:] + l2_penalty * params,
        )

    feature_counts = np.repeat(
        np.r_[counts, np.full(len(labels), counts[0] / len(labels))], len(labels)
    )
    with cached(sequences):
        return ChainModel(
            *unpack_params(
                minimise(
                    objective,
                    feature_counts / len(labels) + l2_penalty,
                    passes,
                    tolerance,
                )
            )
        )


def predict_chain_labels(
    df: DataFrame, chain_key: Sequence[str], model: ChainModel
) -> DataFrame:
    """Decode each chain's best sequence, replacing ``tokens`` with emission ``scores`` and the ``predicted`` label.

    Also adds the sequence's ``total`` score and ``next_scores``, the transition scores from the predicted label.
    Positions must be consecutive and start at 1. A model with no labels yields nulls, empty arrays and a total of 0.
    """
    if not len(model.labels):
        empty_array = array().cast("array<double>")
        defaults = {
            "scores": empty_array,
            "total": lit(0.0),
            "predicted": lit(None).cast("string"),
        }
        return df.drop("tokens").withColumns({**defaults, "next_scores": empty_array})
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("array<double>")
    def score(hashes: pa.Array) -> pa.Array:
        return pa.array(
            list(ChainModel(**broadcast_model.value).scores(hashes)),
            pa.list_(pa.float64()),
        )

    decoded = with_best_states(
        df.withColumn("scores", score(_hashes())).drop("tokens"),
        chain_key,
        model.transitions,
    )
    state_lookups = {
        "predicted": lit(model.labels.tolist()),
        "next_scores": lit(model.transitions.tolist()),
    }
    return decoded.withColumns(
        {name: get(values, "state") for name, values in state_lookups.items()}
    ).drop("state")


def _hashes() -> Column:
    return expr(
        f"array_union(array({_BIAS_HASH}), transform(tokens, token -> pmod(hash(token), {NUM_HASH_BUCKETS})))"
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, has_prev: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-row terms of the log partition function, per-row label marginals, and expected transition counts.

    ``has_prev`` marks rows that continue the previous row's sequence. Each time step is vectorised across sequences.
    """
    row_indices = np.arange(len(scores))
    time_steps = row_indices - np.maximum.accumulate(np.where(has_prev, 0, row_indices))
    rows_by_step = np.split(
        time_steps.argsort(kind="stable"), np.bincount(time_steps).cumsum()[:-1]
    )
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)

    forward = exp_scores.copy()
    scales = np.empty_like(max_scores)
    for step, idx in enumerate(rows_by_step):
        if step:
            forward[idx] *= (forward[idx - 1, :, None] * exp_transitions).sum(axis=1)
        scales[idx] = forward[idx].sum(axis=1, keepdims=True)
        forward[idx] /= scales[idx]

    backward = np.ones_like(exp_scores)
    expected_transitions = np.zeros_like(exp_transitions)
    for idx in rows_by_step[:0:-1]:
        backward_terms = (
            exp_transitions
            * (exp_scores[idx] * backward[idx] / scales[idx])[:, None, :]
        )
        backward[idx - 1] = backward_terms.sum(axis=2)
        expected_transitions += quantize(
            forward[idx - 1, :, None] * backward_terms
        ).sum(axis=0)
    return (
        (np.log(scales) + max_scores).ravel(),
        forward * backward,
        expected_transitions,
    )

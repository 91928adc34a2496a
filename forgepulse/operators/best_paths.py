"""Distributed Viterbi decoding and posterior state probabilities for chains of any length.

Each chain is split into slices of bounded length. In a multi-slice chain, each slice is first reduced to a transfer
matrix holding the best score from every entry state to every exit state. These matrices form a much shorter chain,
which is solved recursively to determine the states at slice boundaries. Each slice is then decoded independently.
Tasks only need to hold slices, and the result matches running the Viterbi algorithm on the whole chain.

Replacing max with log-sum-exp turns the same procedure into the forward-backward algorithm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from forgepulse.operators.joins import semi_join
from forgepulse.session import register_pickle_by_value, stage

register_pickle_by_value(__name__)

SLICE_STEPS = 256


class _InferenceMethod(NamedTuple):
    """An algorithm's path score reducer (``combine``), slice solver (``within``) and boundary SQL type (``end``)."""

    combine: np.ufunc
    within: Callable[[pa.Array, pa.Array, pa.Array, pa.Array, np.ndarray], pa.Array]
    end: str


def with_best_states(
    rows: DataFrame, chain_keys: Sequence[str], transitions: np.ndarray
) -> DataFrame:
    """Add each row's ``state`` on its chain's Viterbi path and the path's ``total`` score. Null keys compare equal.

    Each row needs a consecutive, 1-based ``position`` and a ``scores`` array with one value per state. A path's
    total is the sum of its state scores and ``transitions[a, b]`` for each transition from a to b. Ties are
    broken deterministically.
    """
    solved = _solve_chains(
        _to_steps(rows, chain_keys),
        transitions,
        _InferenceMethod(np.maximum, _viterbi_path, "int"),
    )
    return solved.selectExpr("row.*", "outcome AS state", "total")


def with_state_probabilities(
    rows: DataFrame, chain_keys: Sequence[str], transitions: np.ndarray
) -> DataFrame:
    """Add each row's posterior state ``probabilities`` and its chain's log normalizer, ``log_odds``.

    Input rows and path totals are as in :func:`with_best_states`. A path's probability is exp(total - ``log_odds``).
    """
    solved = _solve_chains(
        _to_steps(rows, chain_keys),
        transitions,
        _InferenceMethod(np.logaddexp, _probabilities, "array<double>"),
    )
    return solved.selectExpr("row.*", "outcome AS probabilities", "total AS log_odds")


def _to_steps(rows: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    return rows.select(
        struct(*chain_keys).alias("chain"),
        "position",
        "scores",
        struct(*rows.columns).alias("row"),
    )


def _solve_chains(
    steps: DataFrame, transitions: np.ndarray, method: _InferenceMethod
) -> DataFrame:
    """Return each step's ``row``, ``entry`` and ``exit`` boundary values, ``outcome`` and chain ``total``.

    A step's ``scores`` are indexed either by state or by (previous state, current state).
    """

    @arrow_udf("array<double>")
    def reduce_slices(scores: pa.Array, numbers: pa.Array) -> pa.Array:
        return _compute_transfer_matrices(scores, numbers, transitions, method.combine)

    @arrow_udf(
        f"array<struct<entry: {method.end}, exit: {method.end}, outcome: {method.end}, total: double>>"
    )
    def solve_slices(
        scores: pa.Array, numbers: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        return method.within(scores, numbers, entries, exits, transitions)

    slice_number = expr(f"(position - 1) DIV {SLICE_STEPS} + 1").alias("number")
    sorted_steps = sort_array(collect_list(struct("position", "scores", "row"))).alias(
        "steps"
    )
    slices = stage(steps.groupBy("chain", slice_number).agg(sorted_steps))
    if (second_slices := slices.filter("number = 2")).isEmpty():
        null_boundary = lit(None).cast(method.end)
        slices = slices.withColumns(
            {
                "entry": null_boundary,
                "exit": null_boundary,
                "total": lit(None).cast("double"),
            }
        )
    else:
        reduced_chains = semi_join(slices, second_slices, "chain").withColumns(
            {
                "position": "number",
                "scores": reduce_slices("steps.scores", "number"),
                "row": struct("chain", "number"),
            }
        )
        boundaries = _solve_chains(
            reduced_chains, np.zeros_like(transitions), method
        ).select("row.*", "entry", "exit", "total")
        slices = slices.join(boundaries, ["chain", "number"], "left")
    solved = slices.withColumn(
        "path", solve_slices("steps.scores", "number", "entry", "exit")
    )
    return solved.select("total", inline(arrays_zip("steps", "path"))).selectExpr(
        "steps.row",
        "path.entry",
        "path.exit",
        "path.outcome",
        "coalesce(total, path.total) AS total",
    )


def _iter_step_gains(
    scores: pa.Array, numbers: pa.Array, transitions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each step, yield the indices of the slices containing it and their summed state and transition scores."""
    lengths = scores.value_lengths().to_numpy()
    start_offsets = lengths.cumsum() - lengths
    is_first_slice = numbers.to_numpy() == 1
    values = (
        scores.flatten()
        .flatten()
        .to_numpy()
        .reshape(lengths.sum(), -1, len(transitions))
    )
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths > step)
        has_predecessor = ~is_first_slice[active] | (step > 0)
        yield active, values[
            start_offsets[active] + step
        ] + transitions * has_predecessor[:, None, None]


def _compute_transfer_matrices(
    scores: pa.Array, numbers: pa.Array, transitions: np.ndarray, combine: np.ufunc
) -> pa.Array:
    matrices = np.tile(
        np.where(np.eye(len(transitions)), 0, -np.inf), (len(scores), 1, 1)
    )
    for active, step_scores in _iter_step_gains(scores, numbers, transitions):
        matrices[active] = combine.reduce(
            matrices[active, :, :, None] + step_scores[:, None], axis=2
        )
    return pa.array(list(matrices.reshape(len(scores), -1)))


def _viterbi_path(
    scores: pa.Array,
    numbers: pa.Array,
    entries: pa.Array,
    exits: pa.Array,
    transitions: np.ndarray,
) -> pa.Array:
    """Decode each slice's best path from its entry to its exit state, or to the best final state if the exit is null."""
    best_scores = np.where(
        np.arange(len(transitions)) == entries.fill_null(0).to_numpy()[:, None],
        0,
        -np.inf,
    )
    backpointers = []
    for active, step_scores in _iter_step_gains(scores, numbers, transitions):
        candidate_scores = best_scores[active, :, None] + step_scores
        best_scores[active] = candidate_scores.max(axis=1)
        backpointers.append((active, candidate_scores.argmax(axis=1)))

    exits = exits.fill_null(-1).to_numpy()
    lengths = scores.value_lengths().to_numpy()
    state = np.where(exits < 0, best_scores.argmax(axis=1), exits)
    slice_offsets = np.r_[0, lengths.cumsum()]
    totals = np.repeat(best_scores[np.arange(len(best_scores)), state], lengths)
    prev_states, states = np.empty((2, slice_offsets[-1]), np.int32)
    for step, (active, predecessors) in reversed([*enumerate(backpointers)]):
        states[slice_offsets[active] + step] = state[active]
        prev_states[slice_offsets[active] + step] = state[active] = predecessors[
            np.arange(len(active)), state[active]
        ]
    result = pa.record_batch(
        {"entry": prev_states, "exit": states, "outcome": states, "total": totals}
    )
    return pa.ListArray.from_arrays(slice_offsets, result.to_struct_array())


def _probabilities(
    scores: pa.Array,
    numbers: pa.Array,
    entries: pa.Array,
    exits: pa.Array,
    transitions: np.ndarray,
) -> pa.Array:
    """Run forward-backward on each slice. Entries and exits are the incoming log-space forward and backward messages."""
    num_states = len(transitions)
    lengths = scores.value_lengths().to_numpy()
    slice_offsets = np.r_[0, lengths.cumsum()]
    steps = [*_iter_step_gains(scores, numbers, transitions)]
    prev_log_alpha, log_alpha, log_beta = np.empty((3, slice_offsets[-1], num_states))
    forward = _to_matrix_or_default(
        entries, np.where(np.arange(num_states), -np.inf, 0)
    )
    backward = _to_matrix_or_default(exits, np.zeros(num_states))
    for step, (active, step_scores) in enumerate(steps):
        prev_log_alpha[slice_offsets[active] + step] = forward[active]
        log_alpha[slice_offsets[active] + step] = forward[active] = np.logaddexp.reduce(
            forward[active, :, None] + step_scores, axis=1
        )
    totals = np.repeat(np.logaddexp.reduce(forward + backward, axis=1), lengths)
    for step, (active, step_scores) in reversed([*enumerate(steps)]):
        log_beta[slice_offsets[active] + step] = backward[active]
        backward[active] = np.logaddexp.reduce(
            step_scores + backward[active, None], axis=2
        )

    result = {
        "entry": prev_log_alpha,
        "exit": log_beta,
        "outcome": np.exp(log_alpha + log_beta - totals[:, None]),
    }
    step_offsets = np.arange(len(totals) + 1) * num_states
    list_arrays = {
        name: pa.ListArray.from_arrays(step_offsets, values.ravel())
        for name, values in result.items()
    }
    return pa.ListArray.from_arrays(
        slice_offsets,
        pa.record_batch({**list_arrays, "total": totals}).to_struct_array(),
    )


def _to_matrix_or_default(list_array: pa.Array, default: np.ndarray) -> np.ndarray:
    matrix = np.tile(default, (len(list_array), 1))
    matrix[list_array.is_valid().to_numpy(zero_copy_only=False)] = (
        list_array.flatten().to_numpy().reshape(-1, len(default))
    )
    return matrix

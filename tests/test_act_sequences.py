"""Tests for Viterbi decoding, the linear-chain CRF and per-thread discourse acts. All comment data is synthetic."""

from collections import defaultdict
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from forgepulse import Scope, Store
from forgepulse.operators import best_paths
from forgepulse.operators.descent import minimise
from forgepulse.text.act_sequences import (
    act_confidences,
    load_sequence_model,
    thread_act_sequences,
)
from forgepulse.text.chain_model import (
    ChainModel,
    fit_chain_model,
    predict_chain_labels,
)
from forgepulse.text.cleaning import read_discussion_messages
from forgepulse.text.discourse import THREAD_KEY
from tests.support import at, append_source_rows, rows


def score_path(path, scores, transitions):
    return sum(emission[state] for emission, state in zip(scores, path)) + sum(
        transitions[pair] for pair in pairwise(path)
    )


def score_all_paths(scores, transitions):
    return [
        score_path(path, scores, transitions)
        for path in product(range(len(transitions)), repeat=len(scores))
    ]


def reference_best_score(scores, transitions):
    """Compute the best path score by brute force for small inputs, otherwise with the Viterbi algorithm."""
    if len(transitions) ** len(scores) < 400:
        return max(score_all_paths(scores, transitions))
    best_scores = np.array(scores[0])
    for emission in scores[1:]:
        best_scores = (best_scores[:, None] + transitions).max(axis=0) + emission
    return best_scores.max()


def reference_log_partition(scores, transitions):
    """Compute the log partition function by brute force for small inputs, otherwise with the forward algorithm."""
    if len(transitions) ** len(scores) < 400:
        return np.logaddexp.reduce(score_all_paths(scores, transitions))
    log_alpha = np.array(scores[0])
    for emission in scores[1:]:
        log_alpha = np.logaddexp.reduce(log_alpha[:, None] + transitions) + emission
    return np.logaddexp.reduce(log_alpha)


def reference_marginal_probability(state, index, scores, transitions):
    """Compute the marginal probability of ``state`` at ``index`` by masking all other states at that step."""
    masked = [
        *scores[:index],
        np.where(np.arange(len(transitions)) == state, scores[index], -np.inf),
    ]
    return np.exp(
        reference_log_partition(masked + scores[index + 1 :], transitions)
        - reference_log_partition(scores, transitions)
    )


def test_paths_merged_across_slices_are_globally_optimal(spark, monkeypatch):
    monkeypatch.setattr(best_paths, "SLICE_STEPS", 4)
    rng = np.random.default_rng(0)
    # Small integer scores produce many ties, which must be broken consistently across slices.
    transitions = rng.integers(-3, 4, (3, 3)).astype(float)
    lengths = {None: 5, 1: 1, 2: 4, 3: 5, 4: 16, 5: 17, 6: 150}
    chains = {
        key: rng.integers(-1, 2, (length, 3)).astype(float).tolist()
        for key, length in lengths.items()
    }
    steps = [
        (key, position, emission)
        for key, scores in chains.items()
        for position, emission in enumerate(scores, 1)
    ]
    steps_df = spark.createDataFrame(
        steps[::-1], "key int, position bigint, scores array<double>"
    )
    decoded_df = best_paths.with_best_states(steps_df, ["key"], transitions)
    results = rows(decoded_df, "key", "position", "state", "total")
    for key, scores in chains.items():
        path, totals = zip(*[row[2:] for row in results if row[0] == key])
        assert len(path) == len(scores)
        assert (
            {*totals}
            == {score_path(path, scores, transitions)}
            == {reference_best_score(scores, transitions)}
        )


def test_marginals_merged_across_slices_match_reference(spark, monkeypatch):
    monkeypatch.setattr(best_paths, "SLICE_STEPS", 4)
    rng = np.random.default_rng(2)
    # Strong self-transitions propagate evidence across many slices. The scores would overflow outside log space.
    transitions = rng.normal(size=(3, 3)) + 4 * np.eye(3)
    lengths = {None: 5, 1: 1, 2: 4, 3: 16, 4: 17, 5: 70}
    chains = {
        key: rng.normal(900, 1, (length, 3)).tolist() for key, length in lengths.items()
    }
    steps = [
        (key, position, emission)
        for key, scores in chains.items()
        for position, emission in enumerate(scores, 1)
    ]
    steps_df = spark.createDataFrame(
        steps[::-1], "key int, position bigint, scores array<double>"
    )
    results = best_paths.with_state_probabilities(
        steps_df, ["key"], transitions
    ).collect()
    assert len(results) == len(steps)
    for key, position, _, probabilities, log_partition in results:
        expected = [
            reference_marginal_probability(
                state, position - 1, chains[key], transitions
            )
            for state in range(3)
        ]
        assert probabilities == pytest.approx(expected, abs=1e-8)
        assert log_partition == pytest.approx(
            reference_log_partition(chains[key], transitions), abs=1e-8
        )


def test_loss_matches_brute_force_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = ChainModel(
        np.array([*"abc"]),
        np.array([-1, 4, 9]),
        rng.normal(size=(3, 3)),
        rng.normal(size=(3, 3)),
    )
    # The first sequence has a gap after position 3. The second continues its numbering but is in another thread.
    sequences = [
        [(1, "a", [-1, 4]), (2, "c", [-1, 7]), (3, "c", [-1, 4, 9]), (5, "b", [-1])],
        [(6, "a", [-1, 9])],
    ]
    batch = pa.array(
        [
            [dict(zip(["position", "label", "hashes"], step)) for step in steps]
            for steps in sequences
        ]
    )
    expected = 0
    for segment in (sequences[0][:3], sequences[0][3:], sequences[1]):
        scores = [
            model.weights[np.isin(model.hashes, hashes)].sum(axis=0)
            for *_, hashes in segment
        ]
        gold_score = score_path(
            ["abc".index(label) for _, label, _ in segment], scores, model.transitions
        )
        expected += (
            np.logaddexp.reduce(score_all_paths(scores, model.transitions)) - gold_score
        )
    loss, *gradient = model.loss_and_gradient(batch)
    assert loss == pytest.approx(expected, abs=1e-5)

    def compute_loss(delta):
        perturbed = replace(
            model,
            weights=model.weights + delta[:3],
            transitions=model.transitions + delta[3:],
        )
        return perturbed.loss_and_gradient(batch)[0]

    numerical_grad = [
        (compute_loss(delta) - compute_loss(-delta)) / 0.02
        for delta in 0.01 * np.eye(18).reshape(18, 6, 3)
    ]
    assert gradient == pytest.approx(numerical_grad, abs=1e-3)


def test_minimise_converges_on_ill_conditioned_quadratic():
    hessian = np.array([[100.0, 9, 0], [9, 1, 0], [0, 0, 0.01]])
    optimum = np.array([1.0, -2, 30])

    def objective(point):
        return (point - optimum) @ hessian @ (point - optimum) / 2, hessian @ (
            point - optimum
        )

    assert minimise(
        objective, hessian.diagonal() / 50, passes=25, tolerance=0
    ) == pytest.approx(optimum, abs=1e-4)


def test_transitions_label_uninformative_comments_regardless_of_partitioning(spark):
    # Only a thread's first comment has informative tokens. The rest are identical, and their acts follow a cycle.
    acts = ["question", "answer", "thanks"]
    steps = [
        (
            thread,
            position + 1,
            ["hm" if position else f"opens {thread % 3}"],
            acts[(thread + position) % 3],
        )
        for thread in range(60)
        for position in range(2 + thread % 7)
    ]
    comments_df = spark.createDataFrame(
        steps, "thread int, position bigint, tokens array<string>, label string"
    )
    model = fit_chain_model(comments_df, ["thread"], passes=8)
    assert (
        predict_chain_labels(comments_df, ["thread"], model)
        .filter("predicted <> label")
        .isEmpty()
    )
    refitted = fit_chain_model(comments_df.repartition(3), ["thread"], passes=8)
    assert np.array_equal(refitted.weights, model.weights) and np.array_equal(
        refitted.transitions, model.transitions
    )


@pytest.fixture(scope="module")
def trained(spark, small):
    store = Store(spark, small)
    return store, thread_act_sequences(spark, store)


def test_thread_sequences_are_optimal_and_reproducible_from_saved_model(spark, trained):
    store, acts_df = trained
    metrics = store.read("model_quality/act_sequences").first()
    model = load_sequence_model(store)
    assert metrics.withheld > 100 and metrics.accuracy > metrics.baseline + 0.35

    threads = defaultdict(list)
    for row in (
        acts_df.join(read_discussion_messages(store), "msg_id")
        .orderBy("msg_timestamp", "msg_id")
        .collect()
    ):
        threads[tuple(row[name] for name in THREAD_KEY)].append(row)
    assert sum(map(len, threads.values())) == read_discussion_messages(store).count()
    for comments in threads.values():
        path = [model.labels.tolist().index(row.act) for row in comments]
        scores = [row.act_scores for row in comments]
        assert [row.position for row in comments] == list(range(1, len(comments) + 1))
        assert [row.next_scores for row in comments] == model.transitions[path].tolist()
        actual_scores = {row.thread_score for row in comments} | {
            score_path(path, scores, model.transitions)
        }
        assert actual_scores == {reference_best_score(scores, model.transitions)}

    original_rows = rows(store.read("thread_act_sequences"))
    assert thread_act_sequences(
        spark, store, Scope([1, 2]), retrain=False
    ).count() < len(original_rows)
    assert (
        rows(store.read("thread_act_sequences")) == original_rows
        and store.superseded("models/act_sequences") == []
    )


def test_confidences_match_saved_model_and_are_lower_for_misclassifications(
    spark, trained
):
    store, acts_df = trained
    model = load_sequence_model(store)
    threads = defaultdict(list)
    scored_df = act_confidences(spark, store).join(
        acts_df, ["msg_id", "position", "act"]
    )
    results = (
        scored_df.join(
            read_discussion_messages(store).select("msg_id", "discourse_label"),
            "msg_id",
        )
        .orderBy("position")
        .collect()
    )
    assert (
        len(results) == acts_df.count()
        and store.superseded("models/act_sequences") == []
    )
    for row in results:
        assert sum(row.act_probabilities) == pytest.approx(1, abs=1e-5)
        threads[tuple(row[name] for name in THREAD_KEY)].append(row)
    for comments in threads.values():
        scores = [row.act_scores for row in comments]
        middle = comments[len(comments) // 2]
        marginal_prob = reference_marginal_probability(
            model.labels.tolist().index(middle.act),
            middle.position - 1,
            scores,
            model.transitions,
        )
        path_prob = np.exp(
            middle.thread_score - reference_log_partition(scores, model.transitions)
        )
        assert (middle.confidence, middle.sequence_probability) == pytest.approx(
            (marginal_prob, path_prob), abs=1e-6
        )

    labelled = [
        (row.confidence, row.act == row.discourse_label)
        for row in results
        if row.discourse_label
    ]
    correct, incorrect = (
        [prob for prob, is_correct in labelled if is_correct == outcome]
        for outcome in (True, False)
    )
    assert np.mean(correct) > np.mean(incorrect)


def test_acts_are_null_until_labels_are_available(spark, store_of):
    def make_comment(msg_id, label=None):
        return {
            "msg_id": msg_id,
            "msg_kind": "issue",
            "msg_timestamp": at("2024-01-01"),
            "discourse_label": label,
        }

    store = store_of(messages=[make_comment(1)])
    assert rows(thread_act_sequences(spark, store)) == [(1, 1, None, [], [], 0)]
    assert rows(
        act_confidences(spark, store), "act", "confidence", "act_probabilities"
    ) == [(None, None, [])]
    append_source_rows(store.source.path, "messages", [make_comment(2, "question")])
    assert rows(thread_act_sequences(spark, store, retrain=False)) == [
        (n, n, "question", [0], [0], 0) for n in (1, 2)
    ]

"""Label each thread with its most likely sequence of discourse acts, using comment content and order.

A comment such as "Yes." is ambiguous in isolation, but is an answer when it follows a question. The model learns
these patterns as transition scores between acts and combines them with per-comment scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, exp, expr, get, lit, transform

from forgepulse.functions.vectors import DECIMALS
from forgepulse.operators.best_paths import with_state_probabilities
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently, stage
from forgepulse.sources.arrays import load_arrays, save_arrays
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.chain_model import (
    ChainModel,
    fit_chain_model,
    predict_chain_labels,
)
from forgepulse.text.classifier import build_accuracy_report
from forgepulse.text.cleaning import read_discussion_messages
from forgepulse.text.discourse import THREAD_KEY, build_act_features
from forgepulse.text.parts_of_speech import TAGGER_PATH, train_tagger

MODEL_NAME = "act_sequences"


def thread_act_sequences(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE, retrain: bool = True
) -> DataFrame:
    """Train a CRF on the labelled threads and write each thread's best act sequence to ``thread_act_sequences``.

    Each comment has its predicted ``act``, ``act_scores`` for all acts in ascending label order, and ``next_scores``,
    the transition scores from its act to every act. ``thread_score`` is the total score of the thread's best sequence.
    With no training labels, acts are null and the total is 0. If ``retrain`` is false, any saved model is reused.
    """
    store = open_store(spark, source)
    acts = _predict_sequences(store, scope, retrain)[1].selectExpr(
        "msg_id",
        "repo_id",
        "position",
        "predicted AS act",
        "scores AS act_scores",
        "next_scores",
        "total AS thread_score",
    )
    return store.replace_repos("thread_act_sequences", acts, scope).drop("repo_id")


def act_confidences(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the confidence of each comment's predicted act given its whole thread, and write ``act_confidences``.

    ``act`` comes from the thread's best sequence, and ``sequence_probability`` is the probability of that sequence.
    ``act_probabilities`` holds the marginal probability of each act in ascending label order, and ``confidence`` is
    the marginal of the predicted act. Low-confidence threads are the best candidates for manual labelling.
    Uses the saved model, training one if needed. With no training labels, the list is empty and the others are null.
    """
    store = open_store(spark, source)
    model, comments = _predict_sequences(store, scope, retrain=False)
    if len(model.labels):
        comments = with_state_probabilities(
            comments.drop("next_scores"), THREAD_KEY, model.transitions
        )
    else:
        comments = comments.withColumns(
            {"probabilities": col("scores"), "log_odds": lit(None).cast("double")}
        )
    label_index = (
        array_position(
            lit(model.labels.tolist()).cast("array<string>"), col("predicted")
        ).cast("int")
        - 1
    )
    confidences = comments.select(
        "msg_id",
        *THREAD_KEY,
        "position",
        col("predicted").alias("act"),
        F.round(get("probabilities", label_index), DECIMALS).alias("confidence"),
        transform("probabilities", lambda prob: F.round(prob, DECIMALS)).alias(
            "act_probabilities"
        ),
        F.round(exp(col("total") - col("log_odds")), DECIMALS).alias(
            "sequence_probability"
        ),
    )
    return store.replace_repos("act_confidences", confidences, scope)


def load_sequence_model(store: Store) -> ChainModel | None:
    """Load the latest saved model, or return None if it is missing or was trained without labels."""
    if not store.has_written(f"models/{MODEL_NAME}"):
        return None
    model = ChainModel(**load_arrays(store.published(f"models/{MODEL_NAME}")))
    return model if len(model.labels) else None


def _predict_sequences(
    store: Store, scope: Scope, retrain: bool
) -> tuple[ChainModel, DataFrame]:
    """Return the model and its predictions for the comments in scope. Training always uses all repositories."""
    model = None if retrain else load_sequence_model(store)
    tagger = store.read(TAGGER_PATH) if model else train_tagger(store)
    comments = stage(build_act_features(read_discussion_messages(store, scope), tagger))
    if not model:
        examples = (
            comments
            if scope == FULL_SCOPE
            else stage(build_act_features(read_discussion_messages(store), tagger))
        )
        model, _ = run_concurrently(
            store.spark,
            lambda: _fit_and_save(store, examples),
            lambda: _evaluate_on_holdout(store, examples),
        )
    return model, predict_chain_labels(
        comments.drop("label", "withheld"), THREAD_KEY, model
    )


def _fit_and_save(store: Store, comments: DataFrame) -> ChainModel:
    model = fit_chain_model(comments, THREAD_KEY)
    with store.publishing(f"models/{MODEL_NAME}") as model_dir:
        save_arrays(model_dir, **vars(model))
    return model


def _evaluate_on_holdout(store: Store, comments: DataFrame) -> None:
    """Fit on the training threads and write the holdout accuracy, with and without transition scores."""
    model = fit_chain_model(comments.filter("NOT withheld"), THREAD_KEY)
    acts = lit(model.labels.tolist()).cast("array<string>")
    emission_only = get(
        acts, expr("int(array_position(scores, array_max(scores))) - 1")
    )
    predictions = predict_chain_labels(
        comments.filter("withheld"), THREAD_KEY, model
    ).filter("label IS NOT NULL")
    store.write(
        f"model_quality/{MODEL_NAME}",
        build_accuracy_report(predictions, accuracy_without_transitions=emission_only),
    )

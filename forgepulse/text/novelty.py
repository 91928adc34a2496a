"""Novelty detection for comments.

Each comment's distinct words are feature-hashed into a unit vector. PCA, equivalent to a linear autoencoder,
learns a low-dimensional representation of typical vectors. Comments with a high reconstruction error are
flagged as novel.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from forgepulse.functions.columns import once
from forgepulse.operators.joins import lookup
from forgepulse.operators.principal_axes import PrincipalAxes
from forgepulse.operators.thresholds import otsu_thresholds
from forgepulse.session import ensure_parallelism, stage
from forgepulse.sources.arrays import load_arrays, save_arrays
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.cleaning import read_discussion_messages, with_clean_text

MODEL_PATH = "models/novelty"
VECTOR_SIZE = 256
NUM_COMPONENTS = 32

# Cleaned texts of this length or shorter are never flagged as novel.
SHORT_TEXT_LENGTH = 10


def message_novelty(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save the novelty model, score the discussion messages, and write ``message_novelty``.

    A message ``is_novel`` if its ``reconstruction_error`` exceeds its repository's Otsu ``threshold``.
    """
    store = open_store(spark, source)
    vectors = stage(
        with_word_vectors(
            ensure_parallelism(
                read_discussion_messages(store).select("msg_id", "repo_id", "msg_text")
            )
        )
    )
    errors = stage(with_errors(vectors, train_novelty(store, vectors)))
    return store.write("message_novelty", with_novelty(errors, errors))


def with_word_vectors(messages: DataFrame) -> DataFrame:
    """Replace ``msg_text`` with its ``clean_length`` and a sparse vector in ``indices`` and ``values``.

    Values are quantized to multiples of 1/1024, so their products sum exactly in any order and the model
    does not depend on how the messages are partitioned.
    """
    hashed_words = f"transform(array_remove(split(clean_text, ' '), ''), word -> pmod(hash(word), {VECTOR_SIZE}))"
    return (
        with_clean_text(messages)
        .withColumn(
            "indices", once(expr(f"sort_array(array_distinct({hashed_words}))"))
        )
        .selectExpr(
            "* EXCEPT (msg_text, prose, clean_text)",
            "array_repeat(rint(1024 / sqrt(greatest(size(indices), 1))) / 1024, size(indices)) AS values",
            "length(clean_text) AS clean_length",
        )
    )


def fit_without_outliers(vectors: DataFrame, vector_size: int) -> PrincipalAxes:
    """Fit a model, then refit on its inliers so that it does not learn to reconstruct outliers."""
    initial_model = PrincipalAxes.fit(vectors, vector_size, NUM_COMPONENTS)
    scored = stage(
        vectors.select(
            "repo_id",
            "indices",
            "values",
            initial_model.reconstruction_error().alias("error"),
        )
    )
    thresholds = stage(otsu_thresholds(scored, "repo_id", "error"))
    inliers = lookup(scored, thresholds, "repo_id").filter("error <= threshold")
    return PrincipalAxes.fit(inliers, vector_size, NUM_COMPONENTS)


def train_novelty(store: Store, vectors: DataFrame) -> PrincipalAxes:
    """Fit the novelty model on hashed word vectors and save it."""
    model = fit_without_outliers(vectors, VECTOR_SIZE)
    with store.publishing(MODEL_PATH) as model_dir:
        save_arrays(model_dir, **asdict(model))
    return model


def load_or_train_novelty(store: Store, vectors: DataFrame) -> PrincipalAxes:
    """Load the saved novelty model, or train one on ``vectors`` if it is missing or was fitted without any words."""
    if (
        store.has_written(MODEL_PATH)
        and (
            model := PrincipalAxes(**load_arrays(store.published(MODEL_PATH)))
        ).mean.any()
    ):
        return model
    return train_novelty(store, vectors)


def with_errors(vectors: DataFrame, model: PrincipalAxes) -> DataFrame:
    """Replace each vector by its ``reconstruction_error``."""
    return vectors.withColumn(
        "reconstruction_error", model.reconstruction_error()
    ).drop("indices", "values")


def with_novelty(errors: DataFrame, reference_errors: DataFrame) -> DataFrame:
    """Add each repository's ``threshold``, computed from ``reference_errors``, and the ``is_novel`` flag."""
    thresholds = stage(
        otsu_thresholds(reference_errors, "repo_id", "reconstruction_error")
    )
    return lookup(errors, thresholds, "repo_id").selectExpr(
        *errors.columns,
        "threshold",
        f"reconstruction_error > threshold AND clean_length > {SHORT_TEXT_LENGTH} AS is_novel",
    )

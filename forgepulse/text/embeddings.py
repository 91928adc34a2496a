"""Word and comment embeddings, and embedding-based novelty detection.

A comment's embedding is the normalised mean of its unit word vectors. Unlike hashed word features, it keeps
paraphrases of typical comments close to those comments. As in :mod:`forgepulse.text.novelty`, a comment is novel if
its vector has a high reconstruction error under a linear autoencoder.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from forgepulse.functions.vectors import normalise_rows
from forgepulse.operators.joins import lookup
from forgepulse.operators.principal_axes import PrincipalAxes
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import register_pickle_by_value, ensure_parallelism, stage
from forgepulse.sources.arrays import load_arrays, save_arrays
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.cleaning import read_discussion_messages, with_clean_text
from forgepulse.text.novelty import fit_without_outliers, with_errors, with_novelty
from forgepulse.text.skip_gram import RARE_TOKEN, SkipGram

register_pickle_by_value(__name__)

MODEL_PATH = "models/embeddings"

# Approximate number of words per vector lookup batch. Each comment counts as an extra 32 words of overhead.
WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Embeddings:
    """The word vector table (``words``) and the principal ``axes`` of typical comment vectors."""

    words: DataFrame
    axes: PrincipalAxes

    @classmethod
    def saved(cls, store: Store) -> Embeddings | None:
        """Load the latest saved model, or return None if it is missing or its vocabulary is empty."""
        if not store.has_written(MODEL_PATH):
            return None
        model_dir = store.published(MODEL_PATH)
        word_vectors = store.spark.read.parquet((model_dir / "words").path)
        return (
            None
            if word_vectors.isEmpty()
            else cls(word_vectors, PrincipalAxes(**load_arrays(model_dir)))
        )

    def save(self, store: Store) -> None:
        """Save the word vectors and axes together so that readers never see mismatched versions."""
        with store.publishing(MODEL_PATH) as model_dir:
            self.words.write.parquet((model_dir / "words").path)
            save_arrays(model_dir, **asdict(self.axes))

    def with_errors(self, comments: DataFrame) -> DataFrame:
        """Replace the comments' ``words`` by the ``reconstruction_error`` of their vectors."""
        return with_errors(
            with_mean_vectors(comments, self.words, len(self.axes.mean)), self.axes
        )


def discussion_embeddings(
    spark: SparkSession, source: Source, size: int = 300, seed: int = 0
) -> DataFrame:
    """Train embeddings for words used at least twice in discussions, save the model, and write ``embedding_novelty``.

    Returns each ``word`` with its ``occurrences``, the number of ``messages`` containing it, and its ``vector``.
    """
    store = open_store(spark, source)
    model, comment_vectors = _train_and_save(store, SkipGram(size=size, seed=seed))
    _write_novelty(store, with_errors(comment_vectors, model.axes), FULL_SCOPE)
    return model.words.filter(col("word") != RARE_TOKEN).withColumnRenamed(
        "texts", "messages"
    )


def embedding_novelty(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Score the comments in scope with the saved embeddings, training them first if none exist.

    Writes and returns the rows of ``embedding_novelty``: each comment's ``reconstruction_error``, its repository's
    Otsu ``threshold``, and an ``is_novel`` flag.
    """
    store = open_store(spark, source)
    if model := Embeddings.saved(store):
        return _write_novelty(
            store, model.with_errors(read_comment_words(store, scope)), scope
        )
    discussion_embeddings(spark, store)
    return store.read("embedding_novelty", scope)


def load_or_train_embeddings(store: Store) -> Embeddings:
    """Load the saved model, or train one on all discussions if it is missing or its vocabulary is empty."""
    return Embeddings.saved(store) or _train_and_save(store, SkipGram())[0]


def read_comment_words(store: Store, scope: Scope) -> DataFrame:
    """Read the comments in scope and tokenize them using :func:`with_words`."""
    return with_words(
        ensure_parallelism(
            read_discussion_messages(store, scope).select(
                "msg_id", "repo_id", "msg_text"
            )
        )
    )


def with_words(messages: DataFrame) -> DataFrame:
    """Replace ``msg_text`` with the ``words`` and ``clean_length`` of the cleaned text, and stage the result."""
    passthrough_cols = messages.drop("msg_text").columns
    words_expr = "array_remove(split(clean_text, ' '), '') AS words"
    return stage(
        with_clean_text(messages).selectExpr(
            *passthrough_cols, "length(clean_text) AS clean_length", words_expr
        )
    )


def with_mean_vectors(
    comments: DataFrame, word_vectors: DataFrame, vector_size: int
) -> DataFrame:
    """Replace ``words`` with a dense unit vector in ``indices`` and ``values``, or zeros if no word has a vector.

    Out-of-vocabulary words map to the rare token. The vocabulary may be too large to broadcast, and a vector is much
    larger than its word, so each batch of comments looks up each distinct word only once.
    """

    def embed_batch(batch: pa.Table, batch_vectors: pa.Table) -> pa.Table:
        means = _compute_normalized_mean_vectors(
            batch["words"].combine_chunks(), batch_vectors, vector_size
        )
        list_array = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * vector_size, means.astype(np.float32).ravel()
        )
        return batch.drop_columns(["words", "bundle"]).append_column(
            "values", list_array
        )

    n_batches = (
        1
        + comments.agg(zeroifnull(F.sum(F.size("words") + 32))).first()[0]
        // WORDS_PER_BATCH
    )
    batched = comments.withColumn("bundle", pmod(xxhash64("msg_id"), lit(n_batches)))
    batch_words = batched.select(
        col("bundle").alias("asking"),
        explode(array_append("words", RARE_TOKEN)).alias("word"),
    )
    batch_vectors = lookup(
        batch_words.distinct(), word_vectors.select("word", "vector"), "word", "inner"
    )
    cogrouped = batched.groupBy("bundle").cogroup(batch_vectors.groupBy("asking"))
    embedded = cogrouped.applyInArrow(
        embed_batch, f"{comments.drop('words').schema.toDDL()}, values array<float>"
    )
    return embedded.withColumn("indices", lit(None).cast("array<int>"))


def _compute_normalized_mean_vectors(
    word_lists: pa.Array, word_vectors: pa.Table, vector_size: int
) -> np.ndarray:
    """Return the normalised mean vector of each word list.

    Word and output vectors are quantized to multiples of 1/1024, so sums and products are exact in any order.
    """
    vectors = (
        word_vectors["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vector_size)
        .astype(np.float64)
    )
    vectors = np.rint(
        1024 * normalise_rows(np.vstack([vectors, np.zeros(vector_size)]))
    )
    rare_index = pc.index(word_vectors["word"], RARE_TOKEN).as_py()
    word_indices = (
        pc.index_in(word_lists.flatten(), word_vectors["word"].combine_chunks())
        .fill_null(rare_index)
        .to_numpy()
    )
    sums = np.zeros((len(word_lists), vector_size))
    for total, indices in zip(
        sums, np.split(word_indices, word_lists.value_lengths().to_numpy().cumsum())
    ):
        unique_indices, counts = np.unique(indices, return_counts=True)
        total += counts @ vectors[unique_indices]
    return np.rint(1024 * normalise_rows(sums)) / 1024


def _train_and_save(store: Store, skip_gram: SkipGram) -> tuple[Embeddings, DataFrame]:
    """Train and save a model, and return it with the embeddings of all comments."""
    comments = read_comment_words(store, FULL_SCOPE)
    word_vectors = stage(skip_gram.fit(comments))
    comment_vectors = stage(with_mean_vectors(comments, word_vectors, skip_gram.size))
    model = Embeddings(
        word_vectors, fit_without_outliers(comment_vectors, skip_gram.size)
    )
    model.save(store)
    return model, comment_vectors


def _write_novelty(store: Store, errors: DataFrame, scope: Scope) -> DataFrame:
    errors = stage(errors)
    return store.replace_repos("embedding_novelty", with_novelty(errors, errors), scope)

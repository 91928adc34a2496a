"""Topic modelling of community discussions, with a topic distribution per repository."""

from __future__ import annotations

import hashlib
import json
import math
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_repeat,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    size,
    when,
)

from forgepulse.functions.vectors import DECIMALS, with_ml_vector
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import cached, run_concurrently, stage
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.cleaning import STOP_WORDS
from forgepulse.text.terms import Corpus, count_terms

MODEL_PATH = "models/repo_topics"
NUM_TOP_WORDS = 12
ITERATIONS = 20


def repo_topics(
    spark: SparkSession,
    source: Source,
    topics: int = 8,
    seed: int = 0,
    scope: Scope = FULL_SCOPE,
    retrain: bool = True,
) -> DataFrame:
    """Fit a latent Dirichlet allocation model and write each repository's topic distribution to ``repo_topics``.

    Every iteration uses the full training set. Also saves the model with its vocabulary, writes ``topic_words``,
    and appends the run's parameters, perplexity, coherence and diversity to ``topic_model_runs``. A repository with
    no vocabulary words gets a uniform distribution. Returns the rows for the repositories in scope. If ``retrain``
    is false and a saved model exists, it is reused and only those repositories' rows are overwritten.
    """
    store = open_store(spark, source)
    if not retrain and store.has_written(MODEL_PATH):
        return store.replace_repos(
            "repo_topics", _infer_with_saved_model(store, scope), scope
        )
    corpus = Corpus.of(store)
    unigrams = corpus.terms(longest=1, ignored=STOP_WORDS)
    vocabulary = stage(corpus.vocabulary(unigrams))
    vocabulary_terms = sorted(row.term for row in vocabulary.collect())
    vectors = stage(corpus.vectors(count_terms(unigrams, vocabulary), "occurrences"))
    parameters = {
        "k": topics,
        "seed": seed,
        "maxIter": ITERATIONS,
        "learningOffset": 1.0,
        "subsamplingRate": 1.0,
    }
    model, perplexity = None, None
    if vocabulary_terms:
        with cached(
            corpus.training_set(vectors, len(vocabulary_terms))
        ) as training_set:
            model = LDA(optimizer="online", **parameters).fit(training_set)
            perplexity = math.exp(model.logPerplexity(training_set))

    top_word_indices = _get_top_word_indices(model, topics)
    top_words = _typed_literal(
        [
            [vocabulary_terms[index] for index in indices]
            for indices in top_word_indices
        ],
        "array<array<string>>",
    )
    topic_words = (
        spark.range(1)
        .select(posexplode(top_words))
        .selectExpr("pos + 1 AS topic_id", "col top_words")
    )
    distributions = infer_topic_distributions(vectors, model, topics).withColumn(
        "top_words", get(top_words, col("topic_id") - 1)
    )
    quality_metrics, *_ = run_concurrently(
        spark,
        lambda: {
            "perplexity": perplexity,
            **compute_topic_quality(vectors.filter("in_training"), top_word_indices),
        },
        lambda: store.write("repo_topics", distributions),
        lambda: store.write("topic_words", topic_words),
    )
    _save_model(
        store,
        model,
        vocabulary,
        _build_run_record(corpus, parameters, len(vocabulary_terms), quality_metrics),
    )
    return store.read("repo_topics", scope)


def compute_topic_quality(
    vectors: DataFrame, top_word_indices: list[list[int]]
) -> dict[str, float | None]:
    """Compute topic coherence and diversity from the vocabulary indices of each topic's top words.

    ``coherence`` is the mean normalised pointwise mutual information (NPMI) of each topic's word pairs across documents,
    from -1 (never co-occur) to 1 (always co-occur). ``diversity`` is the fraction of top words that are distinct.
    """
    word_pairs = [
        list(pair) for indices in top_word_indices for pair in combinations(indices, 2)
    ]
    word_indices = [index for indices in top_word_indices for index in indices]
    document_words = vectors.select(
        array_intersect("indices", _typed_literal(word_indices, "array<int>")).alias(
            "held"
        )
    )
    pair_indicators = document_words.select(
        "held", posexplode(_typed_literal(word_pairs, "array<array<int>>"))
    ).selectExpr(
        "pos",
        "int(array_contains(held, col[0])) AS a",
        "int(array_contains(held, col[1])) AS b",
    )
    pair_probabilities = pair_indicators.groupBy("pos").agg(
        expr("avg(a) * avg(b) AS by_chance"), expr("avg(a * b) AS joint")
    )
    npmi_expr = (
        "CASE joint WHEN 0 THEN -1 WHEN 1 THEN 1 ELSE ln(by_chance) / ln(joint) - 1 END"
    )
    (coherence,) = pair_probabilities.selectExpr(
        f"round(avg({npmi_expr}), {DECIMALS})"
    ).first()
    return {
        "coherence": coherence,
        "diversity": (
            len(set(word_indices)) / len(word_indices) if word_indices else None
        ),
    }


def infer_topic_distributions(
    vectors: DataFrame, model: LocalLDAModel | None, topics: int
) -> DataFrame:
    """Infer topics from word count vectors, returning one ``probability`` per document and ``topic_id``."""
    distribution = array_repeat(lit(1 / topics), topics)
    if model:
        vectors = model.transform(with_ml_vector(vectors, model.vocabSize()))
        distribution = when(
            size("indices") > 0, vector_to_array("topicDistribution")
        ).otherwise(distribution)
    return vectors.select(
        "repo_id", "message_count", posexplode(distribution)
    ).selectExpr(
        "repo_id",
        "pos + 1 AS topic_id",
        "message_count",
        f"round(col, {DECIMALS}) AS probability",
    )


def _infer_with_saved_model(store: Store, scope: Scope) -> DataFrame:
    model_dir = store.published(MODEL_PATH)
    corpus = Corpus.of(store, scope)
    topic_words = store.read("topic_words")
    model = (
        LocalLDAModel.load((model_dir / "lda").path)
        if (model_dir / "lda").exists()
        else None
    )
    vocabulary = store.spark.read.parquet((model_dir / "vocabulary").path)
    vectors = corpus.vectors(
        count_terms(corpus.terms(longest=1), vocabulary), "occurrences"
    )
    distributions = infer_topic_distributions(vectors, model, topic_words.count())
    return distributions.join(topic_words, "topic_id").select(
        *distributions.columns, "top_words"
    )


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _get_top_word_indices(model: LocalLDAModel | None, topics: int) -> list[list[int]]:
    if not model:
        return [[]] * topics
    return np.argsort(-model.topicsMatrix().toArray().T.round(DECIMALS), kind="stable")[
        :, :NUM_TOP_WORDS
    ].tolist()


def _build_run_record(
    corpus: Corpus,
    parameters: dict,
    vocabulary_size: int,
    quality_metrics: dict[str, float | None],
) -> DataFrame:
    parameters_json = json.dumps(parameters, sort_keys=True)
    return corpus.documents.agg(
        lit(parameters_json).alias("parameters"),
        lit(hashlib.sha256(parameters_json.encode()).hexdigest()).alias(
            "parameters_hash"
        ),
        count("*").alias("documents"),
        count_if("in_training").alias("training_documents"),
        F.sum("message_count").alias("messages"),
        lit(vocabulary_size).alias("vocabulary_size"),
        *[lit(value).alias(name) for name, value in quality_metrics.items()],
    )


def _save_model(
    store: Store,
    model: LocalLDAModel | None,
    vocabulary: DataFrame,
    run_record: DataFrame,
) -> None:
    with store.publishing(MODEL_PATH) as model_dir:
        vocabulary.write.parquet((model_dir / "vocabulary").path)
        if model:
            model.save((model_dir / "lda").path)
    store.append(
        "topic_model_runs", run_record.withColumn("model", lit(model_dir.name))
    )

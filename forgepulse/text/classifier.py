"""A token-list classifier shared by the sentiment and discourse jobs.

Uses Bernoulli Naive Bayes on token presence. Training is a single counting pass, and counts do not
depend on partitioning, so the same examples always produce exactly the same model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)

from forgepulse.functions.columns import once, sums
from forgepulse.operators.descent import sum_by_group
from forgepulse.session import cached, run_concurrently
from forgepulse.sources.store import Store

# Feature hashing bounds the model size regardless of the number of distinct tokens. There is no top-k cutoff:
# the vocabulary includes every hash that occurs in enough examples to be informative.
NUM_HASH_BUCKETS = 1 << 20
MIN_EXAMPLES_PER_TOKEN = 3

# One in this many examples is held out for evaluation.
HOLDOUT_ONE_IN = 5


@dataclass(frozen=True)
class TokenClassifier:
    """Predicts a label from the ``tokens`` column. With no training examples, it has no model and predicts null."""

    model: PipelineModel | None

    @classmethod
    def fit(cls, examples: DataFrame) -> TokenClassifier:
        """Fit on rows with ``tokens``, a string ``label`` and an integer ``weight``."""
        indexer = StringIndexer(
            inputCol="label", outputCol="_class", stringOrderType="alphabetAsc"
        ).fit(examples)
        if not indexer.labels:
            return cls(None)
        examples = with_token_hashes(examples)
        vectorizer = fit_count_vectorizer(examples, binary=True)
        nb_model = NaiveBayes(
            modelType="bernoulli",
            featuresCol="_vector",
            labelCol="_class",
            weightCol="weight",
            predictionCol="_predicted",
            probabilityCol="_probabilities",
            rawPredictionCol="_evidence",
        ).fit(vectorizer.transform(indexer.transform(examples)))
        label_converter = IndexToString(
            inputCol="_predicted", outputCol="predicted", labels=indexer.labels
        )
        return cls(PipelineModel([vectorizer, nb_model, label_converter]))

    @classmethod
    def load(cls, store: Store, name: str) -> TokenClassifier:
        """Load the latest classifier saved as ``name``. Its model is None if it is missing or had no examples."""
        if not store.has_written(f"models/{name}"):
            return cls(None)
        model_dir = store.published(f"models/{name}") / "classifier"
        return cls(PipelineModel.load(model_dir.path) if model_dir.exists() else None)

    def save(self, store: Store, name: str) -> None:
        """Save the classifier as ``models/<name>``."""
        with store.publishing(f"models/{name}") as model_dir:
            if self.model:
                self.model.save((model_dir / "classifier").path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted`` and its probability as ``confidence``.

        Scores whole Arrow batches to avoid MLlib's per-row string and vector overhead.
        """
        if not self.model:
            return df.withColumns(
                {"predicted": lit(None).cast("string"), "confidence": lit(1.0)}
            )
        vectorizer, nb_model, label_converter = self.model.stages
        labels = np.array(label_converter.getLabels(), object)
        log_p_present = nb_model.theta.toArray().T
        log_p_absent = np.log1p(-np.exp(log_p_present))
        vocabulary = np.array(
            [
                int(token_hash or NUM_HASH_BUCKETS)
                for token_hash in vectorizer.vocabulary
            ]
        )
        intercepts = nb_model.pi.toArray() + log_p_absent.sum(axis=0)
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (vocabulary, log_p_present - log_p_absent)
        )

        @arrow_udf("struct<predicted: string, confidence: double>")
        def predict_batch(hashes: pa.Array) -> pa.Array:
            vocab_hashes, weights = broadcast_model.value
            hash_to_index = np.full(NUM_HASH_BUCKETS + 1, -1, np.int32)
            hash_to_index[vocab_hashes] = np.arange(len(vocab_hashes))
            row_indices = hashes.value_parent_indices().to_numpy()
            feature_indices = hash_to_index[hashes.flatten().to_numpy()]
            flat_indices = np.sort(
                (row_indices * len(vocab_hashes) + feature_indices)[
                    feature_indices >= 0
                ]
            )
            row_indices, feature_indices = np.divmod(
                flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(vocab_hashes)
            )
            scores = (
                sum_by_group(row_indices, weights[feature_indices], len(hashes))
                + intercepts
            )
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            predicted = pa.array(labels[scores.argmax(axis=1)], pa.string())
            return pa.record_batch(
                {"predicted": predicted, "confidence": 1 / exp_scores.sum(axis=1)}
            ).to_struct_array()

        return df.withColumn("_guess", once(predict_batch(hash_tokens()))).select(
            *df.columns, "_guess.*"
        )


def is_holdout(*key_cols: str | Column) -> Column:
    """Return whether the key belongs to the deterministic, hash-based holdout split."""
    return pmod(xxhash64(*key_cols), lit(HOLDOUT_ONE_IN)) == 0


def is_validation(*key_cols: str | Column) -> Column:
    """Return whether the key belongs to the tuning split, which is disjoint from the holdout and equally sized."""
    return pmod(xxhash64(*key_cols), lit(HOLDOUT_ONE_IN)) == 1


def build_accuracy_report(
    predictions: DataFrame, *mean_cols: str, **baselines: Column
) -> DataFrame:
    """Summarise ``label`` and ``predicted`` in one row: ``withheld`` count, ``accuracy`` and majority-class share.

    Also reports the mean of each of ``mean_cols``, and the accuracy of each of ``baselines`` under its keyword name.
    """
    prediction_cols = {"accuracy": col("predicted"), **baselines}
    correct_counts = [
        count_if(prediction == col("label")).alias(name)
        for name, prediction in prediction_cols.items()
    ]
    per_label = predictions.groupBy("label").agg(
        count("*").alias("n"), *correct_counts, *sums(*mean_cols)
    )
    mean_exprs = [
        f"sum({name}) / sum(n) AS {name}" for name in (*prediction_cols, *mean_cols)
    ]
    return per_label.selectExpr(
        "coalesce(sum(n), 0) AS withheld", "max(n) / sum(n) AS baseline", *mean_exprs
    )


def train_classifier(store: Store, name: str, examples: DataFrame) -> TokenClassifier:
    """Fit and save a model on all examples, while concurrently running a holdout evaluation on the ``withheld`` rows.

    Writes the holdout accuracy and the majority-class baseline to ``model_quality/<name>``.
    """

    def fit_and_save() -> TokenClassifier:
        classifier = TokenClassifier.fit(examples)
        classifier.save(store, name)
        return classifier

    def evaluate_on_holdout() -> None:
        predictions = TokenClassifier.fit(examples.filter("NOT withheld")).predict(
            examples.filter("withheld")
        )
        store.write(f"model_quality/{name}", build_accuracy_report(predictions))

    with cached(examples):
        return run_concurrently(store.spark, fit_and_save, evaluate_on_holdout)[0]


def hash_tokens() -> Column:
    """Map each element of ``tokens`` to its hash bucket."""
    return expr(f"transform(tokens, token -> pmod(hash(token), {NUM_HASH_BUCKETS}))")


def with_token_hashes(df: DataFrame) -> DataFrame:
    """Add ``_hashes``, the hashed ``tokens`` used as model input."""
    return df.withColumn("_hashes", hash_tokens().cast("array<string>"))


def fit_count_vectorizer(examples: DataFrame, binary: bool) -> CountVectorizerModel:
    """Fit a vectorizer from ``_hashes`` to ``_vector``, keeping hashes that meet the minimum document frequency.

    If unseen hashes were also features, their absence would bias predictions towards the majority class.
    """
    doc_freqs = (
        examples.selectExpr("explode(array_distinct(_hashes)) AS hashed")
        .groupBy("hashed")
        .count()
    )
    vocabulary = (
        doc_freqs.filter(col("count") >= MIN_EXAMPLES_PER_TOKEN)
        .toArrow()["hashed"]
        .to_pylist()
    )
    # MLlib rejects an empty vocabulary, so fall back to an empty string, which never matches a hash.
    return CountVectorizerModel.from_vocabulary(
        sorted(vocabulary) or [""], "_hashes", "_vector", binary=binary
    )

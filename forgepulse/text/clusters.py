"""Cluster repositories by discussion topic."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from forgepulse.functions.vectors import DECIMALS, to_dense_matrix
from forgepulse.operators.principal_axes import PrincipalAxes
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import cached, run_concurrently, stage
from forgepulse.sources.arrays import load_arrays, save_arrays
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.terms import Corpus, compute_term_weights

MODEL_PATH = "models/repo_clusters"


@dataclass(frozen=True)
class ClusterModel:
    """A vocabulary, the cluster centroids in its vector space, and a 2D PCA projection for plotting."""

    vocabulary: DataFrame
    centres: np.ndarray
    plane: PrincipalAxes

    @classmethod
    def load(cls, store: Store) -> ClusterModel:
        """Load the latest saved model."""
        model_dir = store.published(MODEL_PATH)
        arrays = load_arrays(model_dir)
        vocabulary = store.spark.read.parquet((model_dir / "vocabulary").path)
        return cls(
            vocabulary, arrays["centres"], PrincipalAxes(arrays["mean"], arrays["axes"])
        )

    def save(self, store: Store) -> None:
        """Save all model artifacts together."""
        with store.publishing(MODEL_PATH) as model_dir:
            self.vocabulary.write.parquet((model_dir / "vocabulary").path)
            save_arrays(
                model_dir,
                centres=self.centres,
                mean=self.plane.mean,
                axes=self.plane.axes,
            )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Replace each vector with its nearest ``cluster``, centroid ``distance``, and projected ``x`` and ``y``."""
        assigned = vectors.withColumns(
            {
                "nearest": _find_nearest_centroid(self.centres),
                "place": self.plane.coordinates(),
            }
        )
        return assigned.selectExpr(
            "* EXCEPT (indices, values, nearest, place)",
            "nearest.*",
            "place[0] AS x",
            "place[1] AS y",
        )


def cluster_repos(
    spark: SparkSession,
    source: Source,
    clusters: int = 4,
    seed: int = 0,
    scope: Scope = FULL_SCOPE,
    retrain: bool = True,
) -> DataFrame:
    """Cluster the repositories' TF-IDF vectors with k-means, save the model, and write ``repo_clusters``.

    ``x`` and ``y`` are coordinates on the first two principal components of the training vectors. Returns the
    repositories in scope. If ``retrain`` is false and a saved model exists, it is reused to reassign only those.
    """
    store = open_store(spark, source)
    if not retrain and store.has_written(MODEL_PATH):
        model = ClusterModel.load(store)
        vectors = build_document_vectors(Corpus.of(store, scope), model.vocabulary)
        return store.replace_repos("repo_clusters", model.assign(vectors), scope)
    corpus = Corpus.of(store)
    vocabulary = stage(corpus.vocabulary(corpus.terms()))
    vectors = stage(build_document_vectors(corpus, vocabulary))
    vocab_size = max(vocabulary.count(), 1)
    centroids, projection = run_concurrently(
        spark,
        lambda: _fit_centroids(corpus, vectors, vocab_size, clusters, seed),
        lambda: PrincipalAxes.fit(vectors.filter("in_training"), vocab_size, 2),
    )
    model = ClusterModel(vocabulary, centroids, projection)
    model.save(store)
    store.write("repo_clusters", model.assign(vectors))
    return store.read("repo_clusters", scope)


def build_document_vectors(corpus: Corpus, vocabulary: DataFrame) -> DataFrame:
    """Build a TF-IDF vector over the vocabulary for each document in the corpus."""
    return corpus.vectors(compute_term_weights(corpus.terms(), vocabulary), "weight")


def _fit_centroids(
    corpus: Corpus, vectors: DataFrame, vocab_size: int, k: int, seed: int
) -> np.ndarray:
    """Run k-means to convergence. With at most ``k`` distinct training vectors, each becomes a centroid."""
    distinct_vectors = (
        vectors.filter("in_training").select("indices", "values").distinct()
    )
    head_batches = (
        distinct_vectors.orderBy("indices", "values")
        .limit(k + 1)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    if not head_batches:
        return np.zeros((1, vocab_size))
    if len(head_batches[0]) <= k:
        return to_dense_matrix(
            head_batches[0]["indices"], head_batches[0]["values"], vocab_size
        )
    with cached(corpus.training_set(vectors, vocab_size)) as training:
        model = KMeans(k=k, seed=seed, initSteps=5, maxIter=1000, tol=1e-6).fit(
            training
        )
        cluster_sizes = model.summary.clusterSizes
    return np.array(
        [
            centroid
            for centroid, size in zip(model.clusterCenters(), cluster_sizes)
            if size
        ]
    )


def _find_nearest_centroid(centroids: np.ndarray) -> Column:
    @arrow_udf("struct<cluster: int, distance: double>")
    def find_nearest(indices: pa.Array, values: pa.Array) -> pa.Array:
        points = to_dense_matrix(indices, values, centroids.shape[1])
        distances = np.array(
            [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
        ).round(DECIMALS)
        fields = [distances.argmin(axis=0).astype(np.int32), distances.min(axis=0)]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    return find_nearest("indices", "values")

"""Feature importance for pull request merges, using gradient-boosted trees.

Unlike the logistic regression in :mod:`forgepulse.insights.merge_outlook`, trees learn thresholds and interactions,
such as large changes being merged only when members make them. Closed pull requests are split into 60% for training,
20% for validation (early stopping) and a 20% holdout used only for evaluation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from forgepulse.functions.vectors import DECIMALS
from forgepulse.insights.merge_outlook import (
    FEATURE_EXPRESSIONS,
    build_training_and_scoring_sets,
)
from forgepulse.session import run_concurrently
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.classifier import is_validation, is_holdout

MODEL_NAME = "merge_factors"

# Upper limit on boosting iterations, even if the validation loss is still improving.
MAX_TREES = 100
TREE_DEPTH = 2
STEP_SIZE = 0.2
MIN_LEAF_ROWS = 20

# Impute nulls with a value below all real ones, so a split can isolate them and no rows are dropped.
_MISSING_SENTINEL = -1e30

_ROWS_PER_PARTITION = 100_000


def merge_factors(spark: SparkSession, source: Source, seed: int = 0) -> DataFrame:
    """Train and save a GBT model on closed pull requests, then write and return ``merge_factors``.

    For each of the seven features, reports the non-null count (``known``), how many of those were merged, and the
    ``importance`` (its share of the total split gain). ``withheld_auc`` is the ROC AUC on the holdout set, or null
    unless that set contains both classes. It is also written to ``model_quality/merge_factors``.
    """
    store = open_store(spark, source)
    return _train_and_save(
        store, build_training_and_scoring_sets(store, AS_OF)[0], seed
    )[1]


def boosted_merge_probability(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Score recent open pull requests with the saved GBT model and write ``boosted_merge_probabilities``.

    Trains a model first if none is saved. Without training data, every probability is 0.5.
    """
    store = open_store(spark, source)
    closed, scoring_df = build_training_and_scoring_sets(store, as_of)
    scored_df = with_merge_probability(
        scoring_df, load_gbt_model(store) or _train_and_save(store, closed, seed=0)[0]
    )
    return store.write(
        "boosted_merge_probabilities",
        scored_df.select("pull_request_id", "repo_id", "merge_probability"),
    )


def fit_gbt_model(closed: DataFrame, seed: int = 0) -> GBTClassificationModel | None:
    """Fit a GBT model with early stopping on validation loss. Return None if there are no training rows."""
    train_val_df = closed.filter(~is_holdout("pull_request_id")).withColumn(
        "validates", is_validation("pull_request_id")
    )
    n_rows, n_validation, n_merged = train_val_df.agg(
        count("*"), count_if("validates"), F.sum("label")
    ).first()
    if n_rows == n_validation:
        return None
    classifier = GBTClassifier(
        maxIter=MAX_TREES if n_validation and 0 < n_merged < n_rows else 1,
        maxDepth=TREE_DEPTH,
        stepSize=STEP_SIZE,
        minInstancesPerNode=MIN_LEAF_ROWS,
        validationTol=0.0,
        seed=seed,
    )
    if n_validation:
        classifier.setValidationIndicatorCol("validates")
    # Split candidates are sampled per partition, so repartition and sort by key to keep training deterministic.
    partitioned_df = train_val_df.repartition(
        1 + n_rows // _ROWS_PER_PARTITION, "pull_request_id"
    )
    return classifier.fit(
        _with_feature_vector(partitioned_df.sortWithinPartitions("pull_request_id"))
    )


def load_gbt_model(store: Store) -> GBTClassificationModel | None:
    """Load the latest saved GBT model, or return None if there is none."""
    if (
        store.has_written(f"models/{MODEL_NAME}")
        and (model_dir := store.published(f"models/{MODEL_NAME}") / "trees").exists()
    ):
        return GBTClassificationModel.load(model_dir.path)
    return None


def with_merge_probability(
    rows: DataFrame, model: GBTClassificationModel | None
) -> DataFrame:
    """Add ``merge_probability`` to rows that have the seven feature columns."""
    if not model:
        return rows.withColumn("merge_probability", lit(0.5))
    probability = F.round(vector_to_array("probability")[1], DECIMALS).alias(
        "merge_probability"
    )
    return model.transform(_with_feature_vector(rows)).select(
        *rows.columns, probability
    )


def _train_and_save(
    store: Store, closed: DataFrame, seed: int
) -> tuple[GBTClassificationModel | None, DataFrame]:
    model = fit_gbt_model(closed, seed)

    def save_model() -> None:
        with store.publishing(f"models/{MODEL_NAME}") as model_dir:
            if model:
                model.save((model_dir / "trees").path)

    def write_reports() -> DataFrame:
        holdout_df = closed.filter(is_holdout("pull_request_id"))
        auc = (
            lit(_area_under_roc(with_merge_probability(holdout_df, model)))
            .cast("double")
            .alias("withheld_auc")
        )
        n_trees = lit(model.getNumTrees if model else 0).alias("trees")
        store.write(
            f"model_quality/{MODEL_NAME}",
            holdout_df.agg(count("*").alias("withheld"), auc, n_trees),
        )
        return store.write(
            "merge_factors", _summarise_features(closed, model).select("*", auc)
        )

    return model, run_concurrently(store.spark, save_model, write_reports)[1]


def _summarise_features(
    closed: DataFrame, model: GBTClassificationModel | None
) -> DataFrame:
    importances = (
        model.featureImportances.toArray().round(DECIMALS).tolist()
        if model
        else [0.0] * len(FEATURE_EXPRESSIONS)
    )
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("known"),
            count_if(isnotnull(name) & (col("label") == 1)).alias("known_merged"),
            lit(importance).alias("importance"),
        )
        for name, importance in zip(FEATURE_EXPRESSIONS, importances)
    ]
    return closed.agg(array(*feature_stats).alias("features")).select(
        inline("features")
    )


def _area_under_roc(scored_df: DataFrame) -> float | None:
    if scored_df.select("label").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="merge_probability", numBins=0
    )
    return round(evaluator.evaluate(scored_df), DECIMALS)


def _with_feature_vector(rows: DataFrame) -> DataFrame:
    feature_cols = [
        coalesce(col(name).cast("double"), lit(_MISSING_SENTINEL))
        for name in FEATURE_EXPRESSIONS
    ]
    return rows.withColumn("features", array_to_vector(array(*feature_cols)))

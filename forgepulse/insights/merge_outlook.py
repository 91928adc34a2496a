"""Predict the merge probability of recent open pull requests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    lit,
)

from forgepulse.functions.dates import days_between, timestamp_literal
from forgepulse.operators.joins import semi_join, lookup
from forgepulse.operators.ranking import first_per_key
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently, stage
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.classifier import is_holdout
from forgepulse.text.sentiment import load_or_train_sentiment, with_sentiment
from forgepulse.views.threads import with_commit_count

MODEL_NAME = "merge_probability"
RECENT_DAYS = 200

# Author associations in ordinal encoding order, from least to most involved in the project.
AUTHOR_ASSOCIATIONS = ("NONE", "CONTRIBUTOR", "COLLABORATOR", "MEMBER")

# The seven features and their SQL transforms. Counts are long-tailed, so they are log-scaled.
FEATURE_EXPRESSIONS = {
    "commit_count": "log1p(commit_count)",
    "comment_count": "log1p(comment_count)",
    "age_days": "asinh(age_days)",
    "association_level": "association_level",
    "watchers_count": "asinh(watchers_count)",
    "accept_ratio": "accept_ratio",
    "sentiment": "sentiment",
}


def pull_request_features(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return merge features for open pull requests from the last 200 days with at least one commit and comment."""
    store = open_store(spark, source)
    recent_df = store.read("pull_requests", scope).filter(_is_recent_and_open(as_of))
    comments_df = semi_join(_comments(store), recent_df, "pull_request_id")
    features_df = with_pull_request_features(
        store, recent_df, comments_df, scope
    ).filter("commit_count > 0 AND comment_count > 0")
    return features_df.select(
        "pull_request_id",
        "repo_id",
        "commit_count",
        "comment_count",
        "participants",
        _age_days(timestamp_literal(as_of)),
        "association_level",
        "watchers_count",
        "accept_ratio",
    )


def merge_probability(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, retrain: bool = True
) -> DataFrame:
    """Train on closed pull requests and write ``merge_probabilities`` for the recent open ones.

    Fits and saves a logistic regression. A separate fit that excludes the holdout set is evaluated on it,
    and its ROC AUC is written to ``model_quality/merge_probability``. If ``retrain`` is false, the saved
    model is used instead.
    """
    store = open_store(spark, source)
    closed_df, scoring_df = build_training_and_scoring_sets(store, as_of)
    if retrain:
        model, _ = run_concurrently(
            spark,
            lambda: _fit_and_save(store, closed_df),
            lambda: _write_evaluation_report(store, closed_df),
        )
    else:
        model = load_merge_model(store)
    return store.write(
        "merge_probabilities", predict_merge_probability(model, scoring_df)
    )


def build_training_and_scoring_sets(
    store: Store, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the seven features for all closed pull requests (``label`` is 1 if merged) and for recent open ones."""
    comments_df = with_sentiment(
        _comments(store), load_or_train_sentiment(store), store.read("emoticons")
    )
    # Cast to decimal so the mean does not depend on summation order.
    avg_sentiment = (
        avg(col("score").cast("decimal(10,9)")).cast("double").alias("sentiment")
    )
    features_df = with_pull_request_features(
        store, store.read("pull_requests"), comments_df, FULL_SCOPE, avg_sentiment
    )
    labelled_df = stage(
        features_df.select(
            "pull_request_id",
            "repo_id",
            "pr_created_at",
            "pr_closed_at",
            *[name for name in FEATURE_EXPRESSIONS if name != "age_days"],
            expr("double(pr_merged_at IS NOT NULL) AS label"),
            (
                _is_recent_and_open(as_of)
                & expr("commit_count > 0 AND comment_count > 0")
            ).alias("is_wanted"),
        )
    )
    closed_df = labelled_df.filter("pr_closed_at IS NOT NULL").select(
        "*", _age_days(col("pr_closed_at"))
    )
    return closed_df, labelled_df.filter("is_wanted").select(
        "*", _age_days(timestamp_literal(as_of))
    )


def with_pull_request_features(
    store: Store,
    pull_requests_df: DataFrame,
    comments_df: DataFrame,
    scope: Scope,
    *comment_aggs: Column,
) -> DataFrame:
    """Add commit and comment counts, the author's association level and the latest ``repo_info`` metrics."""
    comment_stats_df = comments_df.groupBy("pull_request_id").agg(
        count("*").alias("comment_count"),
        count_distinct("cntrb_id").alias("participants"),
        *comment_aggs,
    )
    repo_info_df = store.read("repo_info", scope).filter("last_updated IS NOT NULL")
    repo_stats_df = first_per_key(
        repo_info_df, ["repo_id"], [desc("last_updated"), desc("repo_info_id")]
    ).selectExpr(
        "repo_id",
        "watchers_count",
        "try_divide(pull_requests_merged, pull_request_count) AS accept_ratio",
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {level}" for level, name in enumerate(AUTHOR_ASSOCIATIONS)
    )
    enriched_df = with_commit_count(store, pull_requests_df, count_merge=True).join(
        comment_stats_df, "pull_request_id", "left"
    )
    return (
        lookup(enriched_df, repo_stats_df, "repo_id")
        .withColumn(
            "association_level",
            expr(f"CASE pr_src_author_association {when_clauses} END"),
        )
        .fillna(0, "comment_count")
    )


def predict_merge_probability(
    model: LogisticRegressionModel | None, df: DataFrame
) -> DataFrame:
    """Predict ``merge_probability`` from the seven feature columns, defaulting to 0.5 without a model."""
    probability = lit(0.5)
    if model:
        df = model.transform(_with_feature_vector(df))
        probability = F.round(vector_to_array("probability")[1], 6)
    return df.select(
        "pull_request_id", "repo_id", probability.alias("merge_probability")
    )


def load_merge_model(store: Store) -> LogisticRegressionModel | None:
    """Load the latest saved model, or return None if there was no training data."""
    model_dir = store.published(f"models/{MODEL_NAME}") / "regression"
    return LogisticRegressionModel.load(model_dir.path) if model_dir.exists() else None


def _comments(store: Store) -> DataFrame:
    messages_df = store.read("messages").filter("msg_kind = 'pull_request'")
    return messages_df.select("pull_request_id", "cntrb_id", "msg_text")


def _is_recent_and_open(as_of: datetime) -> Column:
    cutoff = timestamp_literal(as_of - timedelta(days=RECENT_DAYS))
    return (col("pr_src_state") == "open") & (col("pr_created_at") > cutoff)


def _age_days(end_time: Column) -> Column:
    return floor(days_between("pr_created_at", end_time)).alias("age_days")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Assemble ``features``, imputing nulls with zero and adding missing-value indicators so no rows are dropped."""
    feature_exprs = [
        f"double(coalesce({scaled_expr}, 0)), double({name} IS NULL)"
        for name, scaled_expr in FEATURE_EXPRESSIONS.items()
    ]
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    )


def _fit_model(closed_df: DataFrame) -> LogisticRegressionModel | None:
    return (
        None
        if closed_df.isEmpty()
        else LogisticRegression(regParam=0.01).fit(_with_feature_vector(closed_df))
    )


def _fit_and_save(store: Store, closed_df: DataFrame) -> LogisticRegressionModel | None:
    model = _fit_model(closed_df)
    with store.publishing(f"models/{MODEL_NAME}") as model_dir:
        if model:
            model.save((model_dir / "regression").path)
    return model


def _write_evaluation_report(store: Store, closed_df: DataFrame) -> None:
    holdout_df = closed_df.filter(is_holdout("pull_request_id"))
    model = _fit_model(closed_df.filter(~is_holdout("pull_request_id")))
    auc = None
    if model and not holdout_df.isEmpty():
        auc = BinaryClassificationEvaluator().evaluate(
            model.transform(_with_feature_vector(holdout_df))
        )
    metrics_df = holdout_df.agg(
        count("*").alias("withheld"), lit(auc).cast("double").alias("area_under_roc")
    )
    store.write(f"model_quality/{MODEL_NAME}", metrics_df)

"""End-to-end message analysis: score new comments, then summarise each repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, lit

from forgepulse.operators.joins import semi_join
from forgepulse.operators.ranking import first_per_key
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently, ensure_parallelism, stage
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text import embeddings, novelty, sentiment
from forgepulse.text.cleaning import read_discussion_messages

RECENT_DAYS = 30

_COUNT_CONDITIONS = {
    "messages": "true",
    **sentiment.build_class_conditions("sentiment"),
    "novel_count": "is_novel",
}
_SUMMARY_COLUMNS = ("positive_ratio", "negative_ratio", "novel_count")


def message_insights_run(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    learned_vectors: bool = False,
) -> DataFrame:
    """Score new in-scope discussion messages, and return each repository's sentiment per 15-day period.

    The first run trains and saves the sentiment and novelty models; later runs reuse them. Writes
    ``message_scores``, the period aggregates to ``message_summary``, each repository's last 30 days to
    ``message_daily_counts``, and its latest period's percent change from earlier periods to ``message_shifts``.

    Novelty uses hashed word vectors, or the ``discussion_embeddings`` model if ``learned_vectors`` is set.
    """
    store = open_store(spark, source)
    score_new_messages(store, scope, learned_vectors)
    scores = store.read("message_scores", scope)
    periods = sentiment.count_per_period(scores, **_COUNT_CONDITIONS).selectExpr(
        "repo_id",
        "period_start",
        "messages",
        "positive / messages AS positive_ratio",
        "negative / messages AS negative_ratio",
        "novel_count",
    )
    summary, _ = run_concurrently(
        spark,
        lambda: store.replace_repos("message_summary", periods, scope),
        lambda: store.replace_repos(
            "message_daily_counts", recent_daily_counts(scores), scope
        ),
    )
    store.replace_repos("message_shifts", latest_percent_changes(summary), scope)
    return summary


def score_new_messages(
    store: Store, scope: Scope, learned_vectors: bool = False
) -> None:
    """Append sentiment and novelty scores for unscored messages to ``message_scores``.

    A new message is compared with all messages in its repository that were scored with the same vector type, because
    the two types produce errors on different scales. Existing scores are not updated.
    """
    scored = store.read("message_scores", scope)
    messages = ensure_parallelism(
        read_discussion_messages(store, scope).select(
            "msg_id", "repo_id", "msg_timestamp", "msg_text"
        )
    )
    unscored = messages.join(scored, "msg_id", "left_anti")
    sentiment_df = sentiment.with_sentiment(
        unscored, sentiment.load_or_train_sentiment(store), store.read("emoticons")
    )
    # Train the novelty model on all repositories, regardless of which are scored first.
    if learned_vectors:
        errors = embeddings.load_or_train_embeddings(store).with_errors(
            embeddings.with_words(sentiment_df)
        )
    else:
        vectors = stage(novelty.with_word_vectors(sentiment_df))
        training_vectors = (
            vectors
            if scope == FULL_SCOPE
            else novelty.with_word_vectors(read_discussion_messages(store))
        )
        errors = novelty.with_errors(
            vectors, novelty.load_or_train_novelty(store, training_vectors)
        )
    errors = stage(errors.withColumn("learned_vectors", lit(learned_vectors)))
    comparable_scores = scored.filter(
        expr("learned_vectors IS TRUE") == learned_vectors
    )
    prior_errors = semi_join(
        comparable_scores, errors.select("repo_id").distinct(), "repo_id"
    ).select(*errors.columns)
    store.append(
        "message_scores", novelty.with_novelty(errors, errors.unionByName(prior_errors))
    )


def recent_daily_counts(scores: DataFrame) -> DataFrame:
    """Count messages per day by sentiment and novelty for the 30 days up to each repository's latest message."""
    daily = sentiment.count_per_day(scores, **_COUNT_CONDITIONS)
    age = datediff(F.max("day").over(Window.partitionBy("repo_id")), "day")
    return daily.withColumn("age", age).filter(col("age") < RECENT_DAYS).drop("age")


def latest_percent_changes(summary: DataFrame) -> DataFrame:
    """Return the percent change of each repository's latest period from the mean of its earlier periods."""
    changes = [
        (sentiment.percent_of_prior_mean(name) - 100).alias(f"{name}_shift")
        for name in _SUMMARY_COLUMNS
    ]
    return first_per_key(
        summary.select("repo_id", "period_start", *changes),
        ["repo_id"],
        [desc("period_start")],
    )

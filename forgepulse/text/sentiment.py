"""Sentiment classification of comments, and sentiment trends per repository."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_divide,
)

from forgepulse.functions.columns import once, sums
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import ensure_parallelism
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.classifier import is_validation, is_holdout
from forgepulse.text.cleaning import RewriteRule, apply_rewrite_rules
from forgepulse.text.emoticons import replace_emoticons
from forgepulse.text.one_vs_rest import (
    OneVsRest,
    load_one_vs_rest,
    train_one_vs_rest,
    with_predictions,
)

MODEL_NAME = "sentiment"
PERIOD_DAYS = 15

# Class labels by name, and their training weights in tenths.
CLASSES = {"negative": -1, "neutral": 0, "positive": 1}
CLASS_WEIGHTS = {-1: 4, 0: 3, 1: 3}

# Normalise emoticons to one emoji per polarity, so that rare ones share a feature with common ones.
EMOTICON_RULES = [
    RewriteRule(r"[:;=](?:-?[)d](?![a-z])|(?:\+1|heart|smile|tada|thumbsup):)", " 🙂 "),
    RewriteRule(
        r":(?:[-']?\(|(?:-1|angry|confused|cry|thumbsdown):)", " 🙁 ", sign=":"
    ),
]

# A negation is n't, no, not, never or cannot; the rest of its clause is captured. A token is a word, !, ? or a symbol.
NEGATION_PATTERN = (
    r"n(?:'t|(?<![a-z]n)(?:ot?|ever)|(?<=cann)ot)(?![a-z])([^.,;:!?\n]*+)"
)
TOKEN_PATTERN = r"(\p{L}++|[!?\p{So}])"


def message_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Train on the hand-labelled messages, score all messages, and write ``message_sentiment``.

    ``sentiment`` is -1, 0 or 1, ``confidence`` is its calibrated probability and ``score`` is their product. The
    one-vs-rest TF-IDF model is saved along with its holdout accuracy. An optional ``emoticons`` table extends the
    built-in emoticons; its entries are replaced with their meanings wherever they are delimited by whitespace.
    """
    store = open_store(spark, source)
    messages = ensure_parallelism(
        store.read("messages").select("msg_id", "repo_id", "msg_text")
    )
    scored = with_sentiment(messages, train_sentiment(store), store.read("emoticons"))
    return store.write("message_sentiment", scored.drop("msg_text"))


def sentiment_trend(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate hand-labelled sentiment per repository and 15-day period, and compare it with prior periods.

    An ``_index`` of 100 means that the ratio equals its mean over the prior periods.
    """
    labelled = _labelled(open_store(spark, source).read("messages", scope))
    period_counts = count_per_period(
        scope.during(labelled, "msg_timestamp"),
        **build_class_conditions("sentiment_label"),
    )
    total_expr = " + ".join(CLASSES)
    ratios = period_counts.selectExpr(
        "*",
        *[
            f"{polarity} / ({total_expr}) AS {polarity}_ratio"
            for polarity in ("positive", "negative")
        ],
    )
    return ratios.select(
        "*",
        *[
            percent_of_prior_mean(f"{polarity}_ratio").alias(f"{polarity}_index")
            for polarity in ("positive", "negative")
        ],
    )


def train_sentiment(store: Store) -> OneVsRest | None:
    """Fit, evaluate and save the sentiment model; return None if there are no labelled messages."""
    when_clauses = " ".join(
        f"WHEN {label} THEN {weight}" for label, weight in CLASS_WEIGHTS.items()
    )
    labelled = ensure_parallelism(
        _labelled(store.read("messages")).select(
            "msg_id", "msg_text", "sentiment_label"
        )
    )
    examples = with_sentiment_tokens(labelled, store.read("emoticons")).select(
        "tokens",
        expr("string(sentiment_label) AS label"),
        expr(f"CASE sentiment_label {when_clauses} END AS weight"),
        is_holdout("msg_id").alias("withheld"),
        is_validation("msg_id").alias("calibrates"),
    )
    return train_one_vs_rest(store, MODEL_NAME, examples)


def load_or_train_sentiment(store: Store) -> OneVsRest | None:
    """Load the saved sentiment model, or train one if it is missing or had no labelled examples."""
    return load_one_vs_rest(store, MODEL_NAME) or train_sentiment(store)


def with_sentiment(
    messages: DataFrame, model: OneVsRest | None, emoticons: DataFrame | None = None
) -> DataFrame:
    """Add ``sentiment``, ``confidence`` and ``score``, which depend only on ``msg_text``."""
    sentiment_exprs = (
        "coalesce(int(predicted), 0) AS sentiment",
        "greatest(round(confidence, 6), 1 / 3) AS confidence",
    )
    scored = with_predictions(
        with_sentiment_tokens(messages, emoticons), model
    ).selectExpr(*messages.columns, *sentiment_exprs)
    return scored.withColumn("score", col("sentiment") * col("confidence"))


def with_sentiment_tokens(
    messages: DataFrame, emoticons: DataFrame | None = None
) -> DataFrame:
    """Tokenize the text into ``tokens``. Tokens that follow a negation in the same clause get a "not " prefix."""
    text = col("_text")
    non_negated = regexp_extract_all(
        regexp_replace(text, NEGATION_PATTERN, " not "), lit(TOKEN_PATTERN)
    )
    negated = regexp_extract_all(
        array_join(regexp_extract_all(text, lit(NEGATION_PATTERN)), " "),
        lit(TOKEN_PATTERN),
    )
    tokens = concat(
        non_negated, transform(negated, lambda token: concat(lit("not "), token))
    )
    prepared = messages.withColumn("_text", coalesce("msg_text", lit("")))
    if emoticons is not None:
        prepared = replace_emoticons(prepared, "_text", emoticons)
    normalised = prepared.withColumn("_text", expr("replace(lower(_text), '’', \"'\")"))
    return (
        apply_rewrite_rules(normalised, "_text", EMOTICON_RULES)
        .withColumn("tokens", once(tokens))
        .drop("_text")
    )


def build_class_conditions(sentiment_col: str) -> dict[str, str]:
    """Map each class name to a SQL condition that matches its label in ``sentiment_col``."""
    return {name: f"{sentiment_col} = {label}" for name, label in CLASSES.items()}


def count_per_day(messages: DataFrame, /, **conditions: str) -> DataFrame:
    """Count the messages matching each named SQL condition, per repository and ``day``."""
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return messages.groupBy("repo_id", expr("date(msg_timestamp) AS day")).agg(*counts)


def count_per_period(messages: DataFrame, /, **conditions: str) -> DataFrame:
    """Count the messages matching each condition per 15-day period, starting from each repository's first day.

    The window that finds the first day runs over daily aggregates, so its size is bounded by the number of days.
    """
    day_offset = f"datediff(day, min(day) OVER (PARTITION BY repo_id)) % {PERIOD_DAYS}"
    daily_counts = count_per_day(messages, **conditions).withColumn(
        "period_start", expr(f"day - {day_offset}")
    )
    return daily_counts.groupBy("repo_id", "period_start").agg(*sums(*conditions))


def percent_of_prior_mean(value_col: str) -> Column:
    """Return a period's value as a percentage of its mean over the repository's prior periods; null if that is 0."""
    prior_periods = (
        Window.partitionBy("repo_id")
        .orderBy("period_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return try_divide(100 * col(value_col), avg(value_col).over(prior_periods))


def _labelled(messages: DataFrame) -> DataFrame:
    return messages.filter(col("sentiment_label").isin(*CLASSES.values()))

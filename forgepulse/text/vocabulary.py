"""Word usage across all comments, grouped by stem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    min_by,
    sort_array,
    struct,
)

from forgepulse.functions.columns import sums
from forgepulse.functions.stems import stem
from forgepulse.operators.joins import lookup
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import ensure_parallelism, stage
from forgepulse.sources.store import Source, open_store
from forgepulse.text.terms import extract_words


def word_stems(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each English ``stem`` in the comments, with its word ``forms`` and usage counts.

    Words are lowercased sequences of two or more ASCII letters, excluding @mentions. ``top_form`` is the most frequent
    form, with ties broken alphabetically. ``occurrences`` is the total count; ``messages`` and ``repos`` count those
    containing the stem. Words are aggregated before stemming, so each distinct word is stemmed only once.
    """
    messages = scope.during(
        open_store(spark, source).read("messages", scope), "msg_timestamp"
    )
    texts = ensure_parallelism(messages.select("msg_id", "repo_id", "msg_text"))
    tokens = texts.select(
        "msg_id", "repo_id", explode(extract_words("msg_text")).alias("word")
    )
    word_counts = stage(
        tokens.groupBy("word")
        .agg(count("*").alias("occurrences"))
        .withColumn("stem", stem("word"))
    )
    stem_forms = word_counts.groupBy("stem").agg(
        sort_array(collect_list("word")).alias("forms"),
        min_by("word", struct(-col("occurrences"), "word")).alias("top_form"),
        *sums("occurrences"),
    )
    stem_messages = (
        lookup(tokens, word_counts, "word", "inner")
        .select("stem", "repo_id", "msg_id")
        .distinct()
    )
    counts_per_repo = stem_messages.groupBy("stem", "repo_id").agg(
        count("*").alias("messages")
    )
    return stem_forms.join(
        counts_per_repo.groupBy("stem").agg(
            *sums("messages"), count("*").alias("repos")
        ),
        "stem",
    )

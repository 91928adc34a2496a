"""Streaming jobs over commit rows. Input is not deduplicated, so duplicate rows are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, floor, lit

from forgepulse.functions.columns import sums
from forgepulse.functions.dates import (
    EPOCH,
    leading_day,
    timestamp_literal,
    period_start,
    seconds_between,
)
from forgepulse.identity.addresses import aliases
from forgepulse.identity.affiliation import with_employers
from forgepulse.operators.joins import lookup
from forgepulse.session import stage
from forgepulse.sources.store import Source, open_store
from forgepulse.streaming.batches import run_micro_batches, merge_batch_into_table

# An inactivity gap longer than this ends an author's session.
SESSION_GAP_SECONDS = 30 * 60

_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"


def stream_activity_sessions(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Sessionize each author's commits across repositories into ``activity_sessions``.

    Rows in the same half-hour bucket always share a session, so each batch is pre-aggregated to one span per
    author and bucket. This bounds the span count by elapsed time, however active an author is. The spans are
    sorted together with only the existing sessions that are within the session gap of their time range.
    """
    store = open_store(spark, source)
    commits = store.stream("commits", files_per_batch).selectExpr(
        "cmt_author_raw_email AS email", "cmt_author_timestamp AS time", "cmt_added"
    )

    def update_sessions(batch_df: DataFrame, label: str) -> None:
        time_bucket = floor(
            seconds_between(timestamp_literal(EPOCH), "time") / SESSION_GAP_SECONDS
        ).alias("slot")
        spans = batch_df.groupBy("email", time_bucket).agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            count("*").alias("file_rows"),
            F.sum("cmt_added").alias("added"),
        )
        new_spans = stage(spans.drop("slot"))
        earliest_ends = new_spans.selectExpr(
            f"session_start - {_SESSION_GAP_INTERVAL} AS session_end"
        )
        affected_sessions = stage(
            _find_sessions_within_gap(
                store.read_near("activity_sessions", earliest_ends, onward=True),
                new_spans,
            )
        )
        store.replace_keys(
            "activity_sessions",
            stage(merge_spans_into_sessions(affected_sessions.unionByName(new_spans))),
            label,
            removing=affected_sessions,
        )

    run_micro_batches(
        store, "activity_sessions", commits.filter("time IS NOT NULL"), update_sessions
    )
    return store.read("activity_sessions")


def stream_affiliate_commits(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Enrich incoming commit rows with the author's employer, and return monthly totals per repository and employer.

    The rows are appended to ``affiliated_commits``, and the totals are maintained in ``affiliation_totals``.
    """
    store = open_store(spark, source)
    commits = store.stream("commits", files_per_batch).selectExpr(
        "cmt_id",
        "repo_id",
        "cmt_commit_hash",
        "cmt_author_raw_email",
        "cmt_author_date",
        "cmt_added AS added",
        "cmt_removed AS removed",
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("repo_id", "affiliation", "month").agg(
            *sums("file_rows", "added", "removed")
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        enriched_df = with_employers(
            batch_df,
            aliases(store.read("contributors")),
            store.read("email_rules"),
            ["author"],
        )
        affiliated_df = enriched_df.withColumnsRenamed(
            {"author_email": "email", "author_affiliation": "affiliation"}
        )
        written_df = store.append(
            "affiliated_commits",
            affiliated_df.drop("cmt_author_raw_email", "cmt_author_date"),
            label,
        )
        month = period_start("day", "month").alias("month")
        increments_df = written_df.select(
            "repo_id",
            "affiliation",
            month,
            lit(1).alias("file_rows"),
            "added",
            "removed",
        )
        merge_batch_into_table(
            store, "affiliation_totals", increments_df, aggregate_totals, label
        )

    dated_commits = commits.withColumn("day", leading_day("cmt_author_date")).filter(
        "day IS NOT NULL"
    )
    run_micro_batches(store, "affiliated_commits", dated_commits, process_batch)
    return store.read("affiliation_totals")


def merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    """Merge each author's spans into sessions where they overlap or are within the session gap of each other."""
    author_window = Window.partitionBy("email").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            seconds_between(previous_max_end, "session_start") > SESSION_GAP_SECONDS,
        )
        .withColumn("session", count_if("after_pause").over(author_window))
        .groupBy("email", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sums("file_rows", "added"),
        )
        .drop("session")
    )


def _find_sessions_within_gap(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    time_ranges = spans.groupBy("email").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    is_within_gap = f"session_end >= first - {_SESSION_GAP_INTERVAL} AND session_start <= last + {_SESSION_GAP_INTERVAL}"
    return (
        lookup(sessions, time_ranges, "email", "inner")
        .filter(is_within_gap)
        .select(*sessions.columns)
    )

"""Streaming aggregations over comments and events: running counts and first and latest activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct

from forgepulse.sources.store import Source, open_store
from forgepulse.streaming.batches import upsert_streaming_aggregate
from forgepulse.views.threads import get_latest_close_events

# Window durations for message counts. A window of each duration starts every midnight.
WINDOW_DAYS = (1, 7)


def stream_message_counts(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain each repository's daily and sliding weekly message counts in ``message_counts``."""
    store = open_store(spark, source)
    window_exprs = [
        f"{duration}, day - {offset}"
        for duration in WINDOW_DAYS
        for offset in range(duration)
    ]
    counts = (
        store.stream("messages", files_per_batch)
        .selectExpr(
            "repo_id", "msg_kind = 'issue' AS on_issue", "date(msg_timestamp) AS day"
        )
        .selectExpr(
            "*",
            f"stack({len(window_exprs)}, {', '.join(window_exprs)}) AS (window_days, window_start)",
        )
        .groupBy("repo_id", "window_days", "window_start")
        .agg(count("*").alias("messages"), count_if("on_issue").alias("issue_comments"))
    )
    return upsert_streaming_aggregate(store, "message_counts", counts)


def stream_first_actions(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain each contributor's first and latest comment or event per repository in ``first_actions``."""
    store = open_store(spark, source)
    comments = store.stream("messages", files_per_batch).selectExpr(
        "repo_id", "cntrb_id", "msg_timestamp AS created_at", "'comment' AS action"
    )
    contributor_activity = (
        comments.union(
            store.stream("thread_events", files_per_batch).select(*comments.columns)
        )
        .filter("cntrb_id IS NOT NULL")
        .groupBy("repo_id", "cntrb_id")
        .agg(
            F.min(struct("created_at", "action")).alias("first"),
            F.max("created_at").alias("last_at"),
            count("*").alias("actions"),
        )
    )
    flattened_df = contributor_activity.selectExpr(
        "* EXCEPT (first)",
        "first.created_at AS first_at",
        "first.action AS first_action",
    )
    return upsert_streaming_aggregate(store, "first_actions", flattened_df)


def stream_last_closer(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain each issue's latest close event in ``last_closers``. A late event never overwrites a newer one."""
    store = open_store(spark, source)
    return upsert_streaming_aggregate(
        store,
        "last_closers",
        get_latest_close_events(store.stream("thread_events", files_per_batch)),
    )

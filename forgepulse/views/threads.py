"""Views with one row per thread (issue or pull request) or per thread event.

Comments, events and commits are each pre-aggregated to one row per thread before joining. This avoids
join fan-out and keeps very long threads from skewing the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from forgepulse.functions.dates import hours_between
from forgepulse.ingest.pull_request_details import get_additional_commit_hashes
from forgepulse.operators.joins import (
    semi_join,
    left_join_all,
    lookup,
    split_by_likely_match,
    left_join_children,
)
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import stage
from forgepulse.sources.store import Source, Store, open_store

# Pull request event actions that each get their own count column.
COUNTED_ACTIONS = (
    "assigned",
    "review_requested",
    "labeled",
    "unlabeled",
    "subscribed",
    "mentioned",
    "referenced",
    "closed",
    "head_ref_force_pushed",
    "head_ref_deleted",
    "milestoned",
    "merged",
)

_NON_MERGE_HASHES_EXPR = (
    "array_except(array_compact(commit_shas), array(pr_merge_commit_sha))"
)


def thread_assignments(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one row per assign or unassign event on each issue and pull request, or one row if it has none."""
    store = open_store(spark, source)
    events = store.read("thread_events").filter("action IN ('assigned', 'unassigned')")
    # Materialize this small set of events because the issue and pull request branches each read it twice.
    events = stage(
        events.select(
            "issue_id",
            "pull_request_id",
            "event_id",
            "created_at",
            "action",
            "cntrb_id",
        )
    )

    def build_history(kind: str, table: str, time_prefix: str) -> DataFrame:
        threads = store.read(table, scope).selectExpr(
            f"{kind}_id AS thread_id",
            "repo_id",
            f"{time_prefix}created_at AS created",
            f"{time_prefix}closed_at AS closed",
        )
        assignments = events.selectExpr(
            f"{kind}_id AS thread_id",
            "event_id",
            "created_at AS assign_date",
            "action AS assignment_action",
            "cntrb_id AS assignee",
        )
        return left_join_children(threads, assignments, "thread_id").select(
            lit(kind).alias("thread_kind"), "*"
        )

    return build_history("issue", "issues", "").unionByName(
        build_history("pull_request", "pull_requests", "pr_")
    )


def pull_request_responses(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one row per distinct comment timestamp and author on each pull request, or one row if it has none."""
    store = open_store(spark, source)
    pull_requests = store.read("pull_requests", scope).select(
        "pull_request_id", "repo_id", "cntrb_id", "pr_created_at", "pr_closed_at"
    )
    responses = (
        filter_to_scoped_threads(
            store.read("messages"), pull_requests, "pull_request_id", scope
        )
        .filter("msg_kind IN ('pull_request', 'review')")
        .selectExpr("pull_request_id", "msg_timestamp", "cntrb_id AS msg_cntrb_id")
        .distinct()
    )
    return left_join_children(pull_requests, responses, "pull_request_id")


def pull_request_response_times(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return response times, event counts and change size, one row per pull request in a tracked repository."""
    store = open_store(spark, source)
    pull_requests = store.read("pull_requests", scope)
    tracked_prs = lookup(
        pull_requests,
        store.read("repos").select("repo_id", "rg_name"),
        "repo_id",
        "inner",
    )
    fetched = get_additional_commit_hashes(store, pull_requests)
    fetched = stage(
        fetched.select("pull_request_id", "repo_id", "sha", "pr_merge_commit_sha"),
        compact=True,
    )
    pr_metrics = left_join_all(
        with_commit_count(store, tracked_prs, fetched=fetched),
        "pull_request_id",
        aggregate_comment_times(store, pull_requests, scope),
        count_actions(store, pull_requests, scope),
        compute_change_sizes(store, pull_requests, scope, fetched),
    )
    return pr_metrics.select(
        "pull_request_id",
        "repo_id",
        "rg_name",
        expr("pr_base.label AS base_label"),
        hours_between("pr_created_at", "pr_closed_at").alias("hours_to_close"),
        hours_between("pr_created_at", "first_comment").alias(
            "hours_to_first_response"
        ),
        hours_between("pr_created_at", "last_comment").alias("hours_to_last_response"),
        (hours_between("first_comment", "last_comment") / col("comment_count")).alias(
            "mean_gap_hours"
        ),
        *[
            expr(f"coalesce({name}_count, 0) AS {name}_count")
            for name in ("comment", *COUNTED_ACTIONS)
        ],
        "commit_count",
        "lines_added",
        "lines_removed",
        "file_count",
    )


def filter_to_scoped_threads(
    children: DataFrame, threads: DataFrame, join_key: str, scope: Scope
) -> DataFrame:
    """Filter comments or events to in-scope threads to avoid aggregating unneeded rows.

    A child row is scoped by its parent thread, not its own ``repo_id``. ``FULL_SCOPE`` applies no filter.
    """
    return children if scope == FULL_SCOPE else semi_join(children, threads, join_key)


def aggregate_comment_times(
    store: Store, pull_requests: DataFrame, scope: Scope
) -> DataFrame:
    """Return the min, max and distinct count of comment timestamps for each pull request with comments."""
    comments = store.read("messages").filter("msg_kind = 'pull_request'")
    comments = filter_to_scoped_threads(
        comments, pull_requests, "pull_request_id", scope
    )
    return comments.groupBy("pull_request_id").agg(
        F.min("msg_timestamp").alias("first_comment"),
        F.max("msg_timestamp").alias("last_comment"),
        count_distinct("msg_timestamp").alias("comment_count"),
    )


def count_actions(store: Store, pull_requests: DataFrame, scope: Scope) -> DataFrame:
    """Return an ``<action>_count`` column for each of ``COUNTED_ACTIONS``, per pull request with any events."""
    counts = [
        expr(f"count_if(action = '{action}') AS {action}_count")
        for action in COUNTED_ACTIONS
    ]
    events = filter_to_scoped_threads(
        store.read("thread_events"), pull_requests, "pull_request_id", scope
    )
    return events.groupBy("pull_request_id").agg(*counts)


def get_latest_close_events(events: DataFrame) -> DataFrame:
    """Return each closed issue's latest close event (ID, timestamp and actor) and its number of close events."""
    close_events = events.filter("action = 'closed' AND issue_id IS NOT NULL")
    latest = close_events.groupBy("issue_id").agg(
        F.max(struct("created_at", "event_id", "cntrb_id")).alias("last"),
        count("*").alias("times_closed"),
    )
    return latest.selectExpr(
        "issue_id",
        "last.event_id",
        "last.created_at AS closed_at",
        "last.cntrb_id AS closer_id",
        "times_closed",
    )


def with_commit_count(
    store: Store,
    pull_requests: DataFrame,
    count_merge: bool = False,
    fetched: DataFrame | None = None,
) -> DataFrame:
    """Add ``commit_count``, the number of distinct hashes, including the merge commit only if ``count_merge``.

    Pass a precomputed :func:`get_additional_commit_hashes` result as ``fetched`` to reuse it.
    """
    nested_hashes = (
        "array_distinct(array_compact(commit_shas))"
        if count_merge
        else _NON_MERGE_HASHES_EXPR
    )
    fetched = (
        get_additional_commit_hashes(store, pull_requests)
        if fetched is None
        else fetched
    )
    if not count_merge:
        fetched = fetched.filter("sha IS DISTINCT FROM pr_merge_commit_sha")
    fetched_counts = fetched.groupBy("pull_request_id").agg(
        count("*").alias("commit_count")
    )
    counted_prs = pull_requests.withColumn(
        "_nested", expr(f"coalesce(array_size({nested_hashes}), 0)")
    )
    total = expr("coalesce(commit_count, 0) + _nested")
    return (
        counted_prs.join(fetched_counts, "pull_request_id", "left")
        .withColumn("commit_count", total)
        .drop("_nested")
    )


def compute_change_sizes(
    store: Store,
    pull_requests: DataFrame,
    scope: Scope = FULL_SCOPE,
    fetched: DataFrame | None = None,
) -> DataFrame:
    """Count changed lines and distinct files per pull request with stored commits, excluding the merge commit."""
    nested = pull_requests.selectExpr(
        "pull_request_id", "repo_id", f"explode({_NON_MERGE_HASHES_EXPR}) AS sha"
    )
    fetched = (
        get_additional_commit_hashes(store, pull_requests)
        if fetched is None
        else fetched
    )
    hashes = nested.unionByName(
        fetched.filter("sha IS DISTINCT FROM pr_merge_commit_sha").select(
            *nested.columns
        )
    )
    commits = store.read("commits", scope).withColumnRenamed("cmt_commit_hash", "sha")
    candidate_commits, _ = split_by_likely_match(commits, hashes, ["repo_id", "sha"])
    return (
        lookup(candidate_commits, hashes, ["repo_id", "sha"], "inner")
        .groupBy("pull_request_id")
        .agg(
            F.sum("cmt_added").alias("lines_added"),
            F.sum("cmt_removed").alias("lines_removed"),
            count_distinct("cmt_filename").alias("file_count"),
        )
    )

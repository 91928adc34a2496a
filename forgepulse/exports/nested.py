"""Export threads and contributors as nested JSON records.

By default each entity is a single record, which must fit in one row and one task. If a thread or contributor can have
millions of children, set ``part_size`` to split longer arrays across multiple records, numbered by ``part``.
This applies to messages, reviews, files and assignees. Every part repeats the thread's top-level fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    sort_array,
    struct,
    when,
)

from forgepulse.exports.records import write_records
from forgepulse.functions.columns import sorted_distinct_values
from forgepulse.functions.dates import iso_millis
from forgepulse.ingest.pull_request_details import (
    PULL_REQUEST_KEY,
    get_all_reviews,
    load_pull_request_files,
)
from forgepulse.ingest.threads import load_thread_children
from forgepulse.operators.joins import semi_join, lookup, union_all
from forgepulse.operators.ranking import with_running_values
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views.actions import contributor_actions

_THREAD_KEY = ("thread_kind", "thread_id")


def export_nested_threads(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    updated_since: str | datetime | None = None,
    after: Sequence | None = None,
    part_size: int | None = None,
) -> DataFrame:
    """Write issues (excluding those that are pull requests) and pull requests, with children, to ``exports/threads``.

    Returns a summary of the records read back from the export. ``updated_since`` filters to recently updated
    threads. ``after`` is an exclusive ``(thread_kind, thread_id)`` cursor for keyset pagination.
    """
    store = open_store(spark, source)
    threads = union_all([_read_issues(store, scope), _read_pull_requests(store, scope)])
    threads = Scope(begin=updated_since).during(threads, "updated_at")
    if after is not None:
        kind, thread_id = after
        is_later_in_kind = (col("thread_kind") == kind) & (col("thread_id") > thread_id)
        threads = threads.filter((col("thread_kind") > kind) | is_later_in_kind)
    is_full_export = scope == FULL_SCOPE and updated_since is None and after is None
    summary_columns = ["repo_id", "thread_number", "created_at", "labels", "people"]
    return (
        write_records(
            store,
            "threads",
            _build_thread_records(store, threads, scope, is_full_export, part_size),
        )
        .groupBy(*_THREAD_KEY, *summary_columns)
        .agg(_concat_parts("messages.msg_id").alias("message_ids"))
        .withColumnRenamed("created_at", "created_iso")
    )


def export_pull_request_changes(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    part_size: int | None = None,
) -> DataFrame:
    """Load the raw pull requests, files and assignees, and export the nested records to ``exports/pull_requests``.

    Returns each pull request's changed file paths, line counts and assignees, read back from the export.
    """
    store = open_store(spark, source)
    run_concurrently(
        spark,
        lambda: load_pull_request_files(spark, store),
        lambda: load_thread_children(spark, store),
    )
    records = _build_thread_records(
        store,
        _read_pull_requests(store, scope),
        scope,
        are_all=False,
        part_size=part_size,
    )
    line_totals = [
        expr(
            f"sum(aggregate(files.{name}, 0L, (total, own) -> total + zeroifnull(own))) AS {name}"
        )
        for name in ("additions", "deletions")
    ]
    assignee_ids = sorted_distinct_values(_concat_parts("assignees.cntrb_id")).alias(
        "assignee_ids"
    )
    return (
        write_records(store, "pull_requests", records)
        .groupBy("thread_id", "repo_id", "src_id", "thread_number")
        .agg(
            _concat_parts("files.file_path").alias("file_paths"),
            *line_totals,
            assignee_ids,
        )
        .drop("thread_id")
        .withColumnsRenamed({"src_id": "pr_src_id", "thread_number": "pr_src_number"})
    )


def export_contributor_histories(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    part_size: int | None = None,
) -> DataFrame:
    """Write each contributor's actions per repository, newest first, to ``exports/contributors``.

    Returns the action count and latest action timestamp, read back from the export.
    """
    store = open_store(spark, source)
    action = struct(
        "action_rank", "action", iso_millis("created_at").alias("created_at")
    )
    records = (
        contributor_actions(spark, store, scope)
        .filter("cntrb_id IS NOT NULL")
        .groupBy("cntrb_id", "login", "repo_id", _part_index("action_rank", part_size))
        .agg(sort_array(collect_list(action)).alias("actions"))
    )
    return (
        write_records(store, "contributors", records)
        .groupBy("cntrb_id", "login", "repo_id")
        .agg(
            expr("sum(size(actions)) AS actions"),
            expr("max(array_max(actions.created_at)) AS newest_iso"),
        )
    )


def _read_issues(store: Store, scope: Scope) -> DataFrame:
    issues = store.read("issues", scope).filter("pull_request IS NULL")
    array_columns = {
        "labels": sorted_distinct_values("label_names"),
        "people": sorted_distinct_values("assignee_ids"),
    }
    return issues.withColumns(array_columns).selectExpr(
        "'issue' AS thread_kind",
        "issue_id AS thread_id",
        "repo_id",
        "issue_src_id AS src_id",
        "issue_number AS thread_number",
        "issue_title AS title",
        "issue_state AS state",
        "reporter_id AS cntrb_id",
        "created_at",
        "updated_at",
        "closed_at",
        *array_columns,
    )


def _read_pull_requests(store: Store, scope: Scope) -> DataFrame:
    reviewers = (
        get_all_reviews(store, scope)
        .groupBy("pull_request_id")
        .agg(collect_set("cntrb_id").alias("reviewers"))
    )
    pull_requests = store.read("pull_requests", scope).join(
        reviewers, "pull_request_id", "left"
    )
    array_columns = {
        "labels": sorted_distinct_values("label_names"),
        "people": sorted_distinct_values("reviewers"),
    }
    return pull_requests.withColumns(array_columns).selectExpr(
        "'pull_request' AS thread_kind",
        "pull_request_id AS thread_id",
        "repo_id",
        "pr_src_id AS src_id",
        "pr_src_number AS thread_number",
        "pr_src_title AS title",
        "pr_src_state AS state",
        "cntrb_id",
        "pr_created_at AS created_at",
        "pr_updated_at AS updated_at",
        "pr_closed_at AS closed_at",
        *array_columns,
    )


def _build_thread_records(
    store: Store, threads: DataFrame, scope: Scope, are_all: bool, part_size: int | None
) -> DataFrame:
    """Build one record per thread and ``part`` with a chunk of each child array, grouping all child types in one shuffle."""

    def assign_parts(name: str, children: DataFrame) -> DataFrame:
        if part_size:
            children = with_running_values(
                children, _THREAD_KEY, ["order"], position="position"
            )
        return children.select(
            *_THREAD_KEY,
            _part_index("position", part_size),
            struct("order", "child").alias(name),
        )

    pr_child_dfs = _build_pull_request_children(store, threads, scope)
    child_dfs = {
        **pr_child_dfs,
        "messages": _build_message_children(store, threads, are_all),
    }
    parts = (
        union_all(
            [
                threads.selectExpr(*_THREAD_KEY, "0L AS part"),
                *[assign_parts(*item) for item in child_dfs.items()],
            ]
        )
        .groupBy(*_THREAD_KEY, "part")
        .agg(
            *[sort_array(collect_list(name))["child"].alias(name) for name in child_dfs]
        )
        .withColumns(
            {
                name: when(col("thread_kind") == "pull_request", col(name))
                for name in pr_child_dfs
            }
        )
    )
    return lookup(parts, threads, _THREAD_KEY, "inner").select(
        *threads.columns, "part", *child_dfs
    )


def _build_message_children(
    store: Store, threads: DataFrame, are_all: bool
) -> DataFrame:
    """Return each message of the given threads as a ``child`` struct with an ``order`` sort key."""
    thread_key_expr = "stack(2, 'issue', issue_id, 'pull_request', pull_request_id) AS (thread_kind, thread_id)"
    messages = store.read("messages").selectExpr(
        thread_key_expr, "msg_id", "msg_kind", "cntrb_id", "msg_timestamp", "msg_text"
    )
    thread_messages = (
        messages.filter("thread_id IS NOT NULL")
        if are_all
        else semi_join(messages, threads, _THREAD_KEY)
    )
    message = struct(
        "msg_id",
        "msg_kind",
        "cntrb_id",
        iso_millis("msg_timestamp").alias("created_at"),
        "msg_text",
    )
    return thread_messages.select(
        *_THREAD_KEY,
        struct("msg_timestamp", "msg_id").alias("order"),
        message.alias("child"),
    )


def _build_pull_request_children(
    store: Store, threads: DataFrame, scope: Scope
) -> dict[str, DataFrame]:
    """Return the child DataFrames specific to pull requests, by name. A child's first two fields are its sort key."""
    pull_requests = threads.filter("thread_kind = 'pull_request'").selectExpr(
        *_THREAD_KEY,
        "repo_id",
        "thread_id AS pull_request_id",
        "src_id AS pr_src_id",
        "thread_number AS pr_src_number",
    )

    def join_to_threads(
        children: DataFrame, join_key: Sequence[str], *fields: str | Column
    ) -> DataFrame:
        children = children.select(
            *join_key,
            struct(*fields[:2]).alias("order"),
            struct(*fields).alias("child"),
        )
        return lookup(
            children,
            pull_requests.select(*join_key, *_THREAD_KEY).distinct(),
            join_key,
            "inner",
        ).drop(*join_key)

    submitted_at = iso_millis("pr_review_submitted_at").alias("submitted_at")
    review_fields = (
        submitted_at,
        "pr_review_src_id",
        "cntrb_id",
        "pr_review_state",
        "pr_review_body",
    )
    assignees = store.read("thread_assignees", scope).filter(
        "thread_kind = 'pull_request'"
    )
    assignees = assignees.withColumnsRenamed(
        {"thread_src_id": "pr_src_id", "name": "login"}
    )
    return {
        "reviews": join_to_threads(
            get_all_reviews(store, scope), ["pull_request_id"], *review_fields
        ),
        "files": join_to_threads(
            store.read("pull_request_files", scope),
            PULL_REQUEST_KEY,
            "file_path",
            "additions",
            "deletions",
        ),
        "assignees": join_to_threads(
            assignees, ["repo_id", "pr_src_id"], "cntrb_id", "login"
        ),
    }


def _concat_parts(array_expr: str) -> Column:
    """Return an aggregate expression that concatenates an array's chunks in ``part`` order."""
    return expr(
        f"flatten(sort_array(collect_list(struct(part, {array_expr} AS own))).own)"
    )


def _part_index(position_col: str, part_size: int | None) -> Column:
    if part_size is not None and part_size < 1:
        raise ValueError("a part holds at least one child")
    return expr(
        f"({position_col} - 1) DIV {part_size:d} AS part" if part_size else "0L AS part"
    )

"""Collection runs: each loads the landed input for one phase and then updates the collection status.

Every stage is an idempotent write, and the status is written last. An interrupted run can therefore
be resumed by rerunning it: it reads the same pages, and completed stages are no-ops.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, expr, lit, when

from forgepulse.functions.dates import timestamp_literal
from forgepulse.git.history import HistorySyncResult
from forgepulse.identity.affiliation import UNKNOWN_AFFILIATION, refresh_identities
from forgepulse.identity.resolution import resolve_authors
from forgepulse.ingest import pull_request_details
from forgepulse.ingest.activity import merge_activity
from forgepulse.ingest.contributors import extract_embedded_accounts, merge_contributors
from forgepulse.ingest.threads import merge_threads
from forgepulse.metrics.issues import with_closers
from forgepulse.operators.joins import (
    semi_join,
    left_join_all,
    lookup,
    split_by_likely_match,
    union_all,
)
from forgepulse.operators.upsert import update
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently, stage
from forgepulse.settings import AS_OF, HUB, LAB, OVERLAP_DAYS
from forgepulse.sources.pages import filter_pages_by_kind, parse_pages, parsed_once
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views import commit_summaries

CORE_KINDS = {
    HUB: ("issues", "pulls", "events", "comments"),
    LAB: ("lab_issues", "lab_merge_requests", "lab_events", "lab_notes"),
}
SECONDARY_KINDS = (
    "reviews",
    "review_comments",
    "pull_commits",
    "pull_files",
    "lab_commits",
    "lab_changes",
)

# Tables whose records require an existing parent record.
_CHILD_TABLES = (
    "messages",
    "thread_events",
    "pull_request_reviews",
    "pull_request_commits",
    "pull_request_files",
)


def core_collection_run(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE, full: bool = True
) -> DataFrame:
    """Load the hub's issues and pull requests, then their events and comments, then update closers and status.

    Returns row counts after the load and the number of invalid pages per repository. Unless ``full`` is set, the
    load is incremental, starting two days before each repository's last collection.
    """
    return _collect_core(open_store(spark, source), HUB, scope, full)


def lab_collection_run(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE, full: bool = True
) -> DataFrame:
    """Run the core collection for the lab: issues and merge requests, notes and events, closers and status."""
    return _collect_core(open_store(spark, source), LAB, scope, full)


def secondary_collection_run(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE, full: bool = True
) -> DataFrame:
    """Load reviews, review comments, commits and files for the stored pull requests.

    Returns row counts after the load and the number of invalid pages per repository. Pages for unknown pull
    requests are quarantined until a core run loads the pull request.
    """
    store = open_store(spark, source)
    due_pages = select_due_pages(
        store, scope, SECONDARY_KINDS, None if full else "secondary_last_collected"
    )
    pages = parsed_once(due_pages, SECONDARY_KINDS)
    reviews, commits, files = run_concurrently(
        spark,
        lambda: pull_request_details.merge_reviews(store, pages),
        lambda: pull_request_details.merge_commit_lists(store, pages),
        lambda: pull_request_details.merge_changed_files(store, pages),
    )
    comments = pull_request_details.merge_review_comments(store, pages).filter(
        "msg_kind = 'review'"
    )
    tables = {
        "reviews": reviews,
        "review_comments": comments,
        "commits": commits,
        "files": files,
    }
    tables = {name: store.within(df, scope) for name, df in tables.items()}
    report = stage(
        _build_report(store.read("repos", scope), "secondary", pages, tables)
    )
    _record_status(store, "secondary", report)
    return report.drop("was_collected")


def git_collection_run(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Sync the pulled git histories, resolve commit authors and affiliations, and rebuild the summaries.

    Only changed partitions of ``commits`` are written, once each, and only stale summaries are rebuilt.
    Returns each pulled repository's commit count, and how many commits have a known account and affiliation.
    """
    store = open_store(spark, source)
    sync = HistorySyncResult.plan(store, scope, as_of)
    commits = sync.applied_to(store.read("commits"))
    run_concurrently(
        spark, lambda: resolve_authors(store, commits, as_of), sync.write_messages
    )
    refresh_identities(store, sync.applied_to, sync.shrunk)
    _, staged = run_concurrently(
        spark,
        lambda: commit_summaries.unknown_affiliation_cache(spark, store),
        lambda: commit_summaries.rebuild_stale_repo_summaries(store),
    )
    commit_summaries.rebuild_stale_group_summaries(spark, store, staged=staged)

    conditions = {
        "linked_commits": "cntrb_id IS NOT NULL",
        "affiliated_commits": f"author_affiliation <> '{UNKNOWN_AFFILIATION}'",
    }
    counts = (
        semi_join(store.read_near("commits", sync.pulled), sync.pulled, "repo_id")
        .groupBy("repo_id", "cmt_commit_hash")
        .agg(
            *[
                expr(f"bool_or({condition}) AS {name}")
                for name, condition in conditions.items()
            ]
        )
        .groupBy("repo_id")
        .agg(
            count("*").alias("commits"),
            *[count_if(name).alias(name) for name in conditions],
        )
    )
    report = stage(sync.pulled.join(counts, "repo_id", "left").fillna(0))
    status = report.select(
        "repo_id",
        lit("Success").alias("git_status"),
        timestamp_literal(as_of).alias("git_last_collected"),
        col("commits").alias("commit_sum"),
    )
    store.write("repos", update(store.read("repos"), status, ["repo_id"]))
    return report


def select_due_pages(
    store: Store, scope: Scope, kinds: tuple[str, ...], watermark_col: str | None
) -> DataFrame:
    """Select the in-scope pages of the given kinds, optionally from shortly before a watermark in ``repos``.

    Older pages are also included while any of their records is missing its parent. Only their rejected records
    are listed in ``retried``, because replaying the others could overwrite data from newer pages.
    """
    pages = filter_pages_by_kind(store.read("payloads", scope), *kinds)
    if watermark_col is None:
        return pages.withColumn("retried", lit(None).cast("array<int>"))
    watermarks = store.read("repos").selectExpr(
        "repo_id", f"{watermark_col} - INTERVAL {OVERLAP_DAYS} DAYS AS since"
    )
    pending_retries = (
        union_all(store.read(f"rejected/{table}") for table in _CHILD_TABLES)
        .groupBy("payload_id")
        .agg(
            collect_set("position").alias("retried"),
            expr("bool_or(startswith(problem, 'unknown_')) AS waits"),
        )
        .filter("waits")
    )
    joined = lookup(pages, watermarks, "repo_id").join(
        pending_retries, "payload_id", "left"
    )
    is_old = expr("(fetched_at < since) IS TRUE")
    due_pages = joined.filter(~is_old | col("waits")).withColumn(
        "retried", when(is_old, col("retried"))
    )
    return due_pages.drop("since", "waits")


def _collect_core(store: Store, platform: int, scope: Scope, full: bool) -> DataFrame:
    kinds = CORE_KINDS[platform]
    pages = parsed_once(
        select_due_pages(store, scope, kinds, None if full else "core_last_collected"),
        kinds,
    )

    def merge_accounts() -> DataFrame:
        non_retry_pages = pages.filter("retried IS NULL")
        return merge_contributors(
            store,
            extract_embedded_accounts(
                platform, *[parse_pages(non_retry_pages, kind) for kind in kinds]
            ),
        )

    report, _ = run_concurrently(
        store.spark, lambda: _merge_core(store, platform, scope, pages), merge_accounts
    )
    _record_status(store, "core", report, "issues + pull_requests AS issue_pr_sum")
    return report.drop("was_collected")


def _merge_core(
    store: Store, platform: int, scope: Scope, pages: DataFrame
) -> DataFrame:
    """Merge threads, then their activity, then any changed closers, and return the staged report.

    Closers and counts are computed from in-scope rows only.
    """
    repos = store.read("repos", scope).filter(col("platform_id") == platform)
    issues, pull_requests = (
        store.within(df, scope) for df in merge_threads(store, pages, platform)
    )
    messages, events = (
        store.within(df, scope) for df in merge_activity(store, pages, platform)
    )
    tables = {
        "issues": issues.filter("pull_request IS NULL"),
        "pull_requests": pull_requests,
        "events": events,
        "messages": messages,
    }

    def select_changed_closers(df: DataFrame) -> DataFrame:
        updated = with_closers(df.withColumn("former_closer", col("closer_id")), events)
        return updated.filter("closer_id IS DISTINCT FROM former_closer")

    def write_closers() -> None:
        # Find the changed IDs first, so that text columns are shuffled only for those issues.
        if not (
            changed_ids := stage(select_changed_closers(issues).select("issue_id"))
        ).isEmpty():
            candidates, _ = split_by_likely_match(issues, changed_ids, "issue_id")
            store.merge_keys(
                "issues", stage(select_changed_closers(candidates), compact=True)
            )

    return run_concurrently(
        store.spark,
        lambda: stage(_build_report(repos, "core", pages, tables)),
        write_closers,
    )[0]


def _build_report(
    repos: DataFrame, phase: str, pages: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Return each repository's row count per table, invalid page count and resulting status."""
    page_stats = (
        pages.filter("retried IS NULL")
        .groupBy("repo_id")
        .agg(
            count("problem").alias("bad_pages"),
            expr("max(if(problem IS NULL, fetched_at, NULL)) AS newest"),
        )
    )
    counts = [
        df.groupBy("repo_id").agg(count("*").alias(name)) for name, df in tables.items()
    ]
    return left_join_all(repos, "repo_id", page_stats, *counts).selectExpr(
        "repo_id",
        *[f"coalesce({name}, 0) AS {name}" for name in (*tables, "bad_pages")],
        f"coalesce(newest, {phase}_last_collected) AS last_collected",
        f"if(newest IS NULL, {phase}_status, 'Success') AS {phase}_status",
        "newest IS NOT NULL AS was_collected",
    )


def _record_status(
    store: Store, phase: str, report: DataFrame, *extra_exprs: str
) -> None:
    status = report.filter("was_collected").selectExpr(
        "repo_id",
        f"{phase}_status",
        f"last_collected AS {phase}_last_collected",
        *extra_exprs,
    )
    store.write("repos", update(store.read("repos"), status, ["repo_id"]))

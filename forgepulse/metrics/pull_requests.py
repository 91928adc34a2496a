"""Pull request and review metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, nullifzero

from forgepulse.functions.dates import (
    PERIODS,
    UNIT_SECONDS,
    days_between,
    period_start,
    seconds_between,
)
from forgepulse.metrics.series import (
    count_per_period,
    select_repo_days,
    with_repo_group,
)
from forgepulse.operators.joins import left_join_all, lookup
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views.threads import (
    COUNTED_ACTIONS,
    count_actions,
    aggregate_comment_times,
    filter_to_scoped_threads,
    with_commit_count,
)

# A response time is an outlier if it is more than this many standard deviations from its repository's mean.
OUTLIER_DEVIATIONS = 3


def pull_request_activity_series(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Count opened, merged, closed-unmerged and declined (unmerged, still closed) PRs per repository and period."""
    return count_per_period(
        pull_request_days(open_store(spark, source), scope), periods
    )


def pull_request_acceptance_rate(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE, period: str = "week"
) -> DataFrame:
    """Compute the ratio of merge to ready-for-review events for each repository group and period that has both."""
    store = open_store(spark, source)
    events = store.read("thread_events", scope).filter(
        "action IN ('merged', 'ready_for_review')"
    )
    pr_flags = store.read("pull_requests").selectExpr(
        "pull_request_id", "true AS on_pull_request"
    )
    pr_issue_flags = (
        store.read("issues")
        .filter("pull_request IS NOT NULL")
        .selectExpr("issue_id", "true AS on_issue")
    )
    flagged_events = lookup(
        lookup(scope.during(events, "created_at"), pr_flags, "pull_request_id"),
        pr_issue_flags,
        "issue_id",
    )
    return (
        with_repo_group(store, flagged_events.filter("on_pull_request OR on_issue"))
        .groupBy(
            "repo_group_id", period_start("created_at", period).alias(f"{period}_start")
        )
        .agg(
            expr("count_if(action = 'merged') AS merged"),
            expr("count_if(action <> 'merged') AS ready"),
        )
        .filter("merged > 0 AND ready > 0")
        .withColumn("rate", expr("merged / ready"))
    )


def pull_request_review_summary(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Write each merged pull request's duration to ``review_durations`` and return the :func:`review_summary`."""
    store = open_store(spark, source)
    store.write("review_durations", review_durations(spark, store, scope))
    return review_summary(spark, store, scope)


def review_summary(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute each repository's acceptance rate, merged PR count and mean days to merge (-1 if unavailable).

    The rate is the number of merge and ready-for-review events divided by the number of close events.
    """
    store = open_store(spark, source)
    pull_requests = _with_days_to_merge(store, scope)
    event_counts = (
        filter_to_scoped_threads(
            store.read("thread_events"), pull_requests, "pull_request_id", scope
        )
        .filter("action IN ('merged', 'ready_for_review', 'closed')")
        .groupBy("pull_request_id")
        .agg(
            expr("count_if(action <> 'closed') AS accepting"),
            expr("count_if(action = 'closed') AS closing"),
        )
    )
    return (
        pull_requests.join(event_counts, "pull_request_id", "left")
        .groupBy("repo_id")
        .agg(
            expr(
                "try_divide(nullif(sum(accepting), 0), sum(closing)) AS acceptance_rate"
            ),
            count("pr_merged_at").alias("merged"),
            expr("coalesce(avg(days_to_merge), -1) AS avg_days_to_merge"),
        )
    )


def review_durations(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the fractional days from creation to merge for each merged pull request."""
    merged_prs = _with_days_to_merge(open_store(spark, source), scope).filter(
        "pr_merged_at IS NOT NULL"
    )
    return merged_prs.select(
        "pull_request_id", "repo_id", "pr_created_at", "pr_merged_at", "days_to_merge"
    )


def pull_request_monthly_times(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    period: str = "month",
    unit: str = "hours",
) -> DataFrame:
    """Compute mean close and response times per repository, close period and merged status.

    Includes only closed pull requests with at least one comment. ``unit`` is minutes, hours or days.
    """
    if unit not in UNIT_SECONDS:
        raise ValueError(
            f"unknown unit {unit!r}; choose one of {', '.join(UNIT_SECONDS)}"
        )
    store = open_store(spark, source)
    commented_prs = _closed_with_comment_times(store, scope)
    durations_seconds = {
        "to_close": seconds_between("pr_created_at", "pr_closed_at"),
        "to_first_response": seconds_between("pr_created_at", "first_comment"),
        "to_last_response": seconds_between("pr_created_at", "last_comment"),
        "between_responses": seconds_between("first_comment", "last_comment")
        / col("comment_count"),
    }
    measures = {
        f"{unit}_{name}": duration / UNIT_SECONDS[unit]
        for name, duration in durations_seconds.items()
    }
    return (
        _aggregate_averages(commented_prs, measures, period)
        .groupBy("repo_id", period, "merged_status")
        .agg(
            F.max("pull_requests").alias("pull_requests"),
            *[
                expr(f"max(average) FILTER (WHERE measure = '{name}') AS avg_{name}")
                for name in measures
            ],
        )
    )


def pull_request_monthly_effort(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    period: str = "month",
) -> DataFrame:
    """Compute mean commit, comment and per-action event counts per repository, close period and merged status.

    The commit mean covers pull requests with commits; the others cover those with both a comment and an event.
    """
    store = open_store(spark, source)
    closed_prs = closed_pull_requests(store, scope)
    activity_stats = aggregate_comment_times(store, closed_prs, scope).join(
        count_actions(store, closed_prs, scope), "pull_request_id"
    )
    measures = {
        "commits": nullifzero("commit_count"),
        "comments": col("comment_count"),
        **{action: col(f"{action}_count") for action in COUNTED_ACTIONS},
    }
    return _aggregate_averages(
        left_join_all(
            with_commit_count(store, closed_prs), "pull_request_id", activity_stats
        ),
        measures,
        period,
    )


def pull_request_status_counts(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    period: str = "month",
) -> DataFrame:
    """Compute the closed pull request count and mean days to close per repository, period and merged status."""
    return (
        closed_pull_requests(open_store(spark, source), scope)
        .groupBy(
            "repo_id",
            period_start("pr_closed_at", period).alias(period),
            "merged_status",
        )
        .agg(
            count("*").alias("pull_requests"),
            avg(days_between("pr_created_at", "pr_closed_at")).alias(
                "avg_days_to_close"
            ),
        )
    )


def pull_request_first_response_report(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the days to first comment and an outlier flag for each closed pull request with comments."""
    store = open_store(spark, source)
    responses = _closed_with_comment_times(store, scope).withColumn(
        "days", days_between("pr_created_at", "first_comment")
    )
    # Floating-point error can give identical values a nonzero standard deviation, so check min < max first.
    repo_stats = responses.groupBy("repo_id").agg(
        avg("days").alias("mean"),
        expr("if(min(days) < max(days), stddev_samp(days), NULL) AS spread"),
    )
    return lookup(responses, repo_stats, "repo_id").selectExpr(
        "pull_request_id",
        "repo_id",
        "merged_status",
        "days AS days_to_first_response",
        f"(abs(days - mean) > {OUTLIER_DEVIATIONS} * spread) IS TRUE AS is_outlier",
    )


def pull_request_days(store: Store, scope: Scope) -> dict[str, DataFrame]:
    """Map each pull request activity measure to a DataFrame with one ``(repo_id, day)`` row per occurrence."""
    pull_requests = store.read("pull_requests", scope)
    unmerged_prs = pull_requests.filter("pr_merged_at IS NULL")
    return {
        "opened": select_repo_days(pull_requests, "pr_created_at", scope),
        "accepted": select_repo_days(pull_requests, "pr_merged_at", scope),
        "closed_unmerged": select_repo_days(unmerged_prs, "pr_closed_at", scope),
        "declined": select_repo_days(
            unmerged_prs.filter("pr_src_state = 'closed'"), "pr_closed_at", scope
        ),
    }


def closed_pull_requests(store: Store, scope: Scope) -> DataFrame:
    """Return closed pull requests created in the time window, with ``merged_status`` set to Merged or Rejected."""
    closed_prs = scope.during(
        store.read("pull_requests", scope), "pr_created_at"
    ).filter("pr_closed_at IS NOT NULL")
    return closed_prs.withColumn(
        "merged_status", expr("if(pr_merged_at IS NULL, 'Rejected', 'Merged')")
    )


def _closed_with_comment_times(store: Store, scope: Scope) -> DataFrame:
    closed_prs = closed_pull_requests(store, scope)
    return closed_prs.join(
        aggregate_comment_times(store, closed_prs, scope), "pull_request_id"
    )


def _with_days_to_merge(store: Store, scope: Scope) -> DataFrame:
    pull_requests = scope.during(store.read("pull_requests", scope), "pr_created_at")
    return pull_requests.withColumn(
        "days_to_merge", days_between("pr_created_at", "pr_merged_at")
    )


def _aggregate_averages(
    closed_prs: DataFrame, measures: Mapping[str, Column], period: str
) -> DataFrame:
    """Count and average each measure's non-null values. The average deduplicates on close time and value."""
    id_cols = ["repo_id", "merged_status", "pr_closed_at"]
    unpivoted = closed_prs.withColumns(dict(measures)).unpivot(
        id_cols, list(measures), "measure", "value"
    )
    return (
        unpivoted.filter("value IS NOT NULL")
        .groupBy(
            "repo_id",
            period_start("pr_closed_at", period).alias(period),
            *id_cols[1:],
            "measure",
            "value",
        )
        .count()
        .groupBy("repo_id", period, "merged_status", "measure")
        .agg(F.sum("count").alias("pull_requests"), avg("value").alias("average"))
    )

"""Issue metrics. Pull requests that a platform also lists as issues are excluded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    stddev_samp,
    when,
    year,
)

from forgepulse.functions.dates import (
    PERIODS,
    validate_period,
    timestamp_literal,
    period_start,
    seconds_between,
    whole_days_between,
)
from forgepulse.metrics.series import (
    count_if_per_period,
    select_repo_days,
    first_activity_days,
)
from forgepulse.operators.joins import lookup, union_all
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views.threads import get_latest_close_events, filter_to_scoped_threads

# Nominal period lengths in days, used as the denominator for mean comments per day.
PERIOD_DAYS = {"week": 7, "month": 30, "year": 365}

# Timestamp expression for each measure derived directly from an issue row. NULL excludes the issue from that measure.
_TIMESTAMP_EXPRS = {
    "opened": "created_at",
    "still_open": "if(issue_state = 'open', created_at, NULL)",
    "since_closed": "if(issue_state = 'closed', created_at, NULL)",
    "closed": "closed_at",
}
_MEASURES = (*_TIMESTAMP_EXPRS, "events", "first_time_openers", "first_time_closers")


def issue_activity_series(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Count opened and closed issues, events, and first-time openers and closers per repository and period.

    ``still_open`` and ``since_closed`` split the issues opened in the period by their current state.
    """
    measure_days = _collect_measure_days(open_store(spark, source), scope)
    return count_if_per_period(
        measure_days, {name: f"measure = '{name}'" for name in _MEASURES}, periods
    )


def issue_lifetimes(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return each issue's time to close (or age if still open), event statistics and abandoned flag.

    An open issue is abandoned if it was last updated before the calendar year of ``as_of``.
    """
    store = open_store(spark, source)
    issues = scope.during(read_issues_excluding_prs(store, scope), "created_at")
    event_stats = (
        filter_to_scoped_threads(store.read("thread_events"), issues, "issue_id", scope)
        .groupBy("issue_id")
        .agg(
            count("*").alias("event_count"), F.max("created_at").alias("last_event_at")
        )
    )
    is_open = col("issue_state") == "open"
    return issues.join(event_stats, "issue_id", "left").select(
        "issue_id",
        "repo_id",
        "reporter_id",
        "created_at",
        expr("CAST(closed_at - created_at AS bigint) AS duration_seconds"),
        whole_days_between("created_at", "closed_at").alias("days_to_close"),
        when(is_open, whole_days_between("created_at", timestamp_literal(as_of))).alias(
            "open_days"
        ),
        coalesce(is_open & (year("updated_at") < as_of.year), lit(False)).alias(
            "abandoned"
        ),
        expr("coalesce(event_count, 0) AS event_count"),
        "last_event_at",
    )


def issue_closers_and_participants(spark: SparkSession, source: Source) -> DataFrame:
    """Write each issue's latest closer to ``issues`` and return it with the participant count."""
    store = open_store(spark, source)
    issues = store.write(
        "issues", with_closers(store.read("issues"), store.read("thread_events"))
    )
    return _count_participants(_comments(store), issues.filter("pull_request IS NULL"))


def issue_participants(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each issue's latest closer and distinct participant count (closer and commenters). Read-only."""
    store = open_store(spark, source)
    issues = scope.during(read_issues_excluding_prs(store, scope), "created_at")
    events = filter_to_scoped_threads(
        store.read("thread_events"), issues, "issue_id", scope
    )
    return _count_participants(
        filter_to_scoped_threads(_comments(store), issues, "issue_id", scope),
        with_closers(issues, events),
    )


def issue_health(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute each repository's open issue count, closed ratio, and mean times to close and to first comment."""
    store = open_store(spark, source)
    issues = scope.during(read_issues_excluding_prs(store, scope), "created_at")
    comments = filter_to_scoped_threads(_comments(store), issues, "issue_id", scope)
    first_comments = comments.groupBy("issue_id").agg(
        F.min("msg_timestamp").alias("first_comment")
    )
    return (
        issues.join(first_comments, "issue_id", "left")
        .groupBy("repo_id")
        .agg(
            count("*").alias("issues"),
            expr("count_if(issue_state = 'open') AS backlog"),
            expr(
                "nullif(count_if(issue_state = 'closed'), 0) / count(*) AS throughput"
            ),
            avg(seconds_between("created_at", "closed_at")).alias(
                "avg_resolution_seconds"
            ),
            avg(whole_days_between("created_at", "first_comment")).alias(
                "avg_days_to_first_comment"
            ),
        )
    )


def issue_comment_stats(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE, period: str = "week"
) -> DataFrame:
    """Compute the issue comment total, daily mean and standard deviation per repository and week, month or year.

    ``mean`` averages over the whole period; the ``daily_`` columns include only days with comments.
    """
    validate_period(period, tuple(PERIOD_DAYS))
    store = open_store(spark, source)
    comments = scope.during(_comments(store), "msg_timestamp").selectExpr(
        "issue_id", "date(msg_timestamp) AS day"
    )
    repo_comments = lookup(
        comments,
        read_issues_excluding_prs(store, scope).select("issue_id", "repo_id"),
        "issue_id",
        "inner",
    )
    daily_counts = repo_comments.groupBy("repo_id", "day").count()
    return daily_counts.groupBy(
        "repo_id", period_start("day", period).alias(f"{period}_start")
    ).agg(
        F.sum("count").alias("comments"),
        (F.sum("count") / PERIOD_DAYS[period]).alias("mean"),
        avg("count").alias("daily_average"),
        stddev_samp("count").alias("daily_stddev"),
    )


def read_issues_excluding_prs(store: Store, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Read the ``issues`` table, excluding pull requests."""
    return store.read("issues", scope).filter("pull_request IS NULL")


def issue_days(store: Store, scope: Scope) -> dict[str, DataFrame]:
    """Map each issue activity measure to a DataFrame with one ``(repo_id, day)`` row per occurrence."""
    measure_days = _collect_measure_days(store, scope)
    return {
        name: measure_days.filter(col("measure") == name).drop("measure")
        for name in _MEASURES
    }


def with_closers(issues: DataFrame, events: DataFrame) -> DataFrame:
    """Set ``closer_id`` to the actor of each issue's latest close event, with no fallback to earlier closers."""
    closers = get_latest_close_events(events).select("issue_id", "closer_id")
    return issues.drop("closer_id").join(closers, "issue_id", "left")


def _collect_measure_days(store: Store, scope: Scope) -> DataFrame:
    """Return one ``(repo_id, day, measure)`` row per occurrence. Issue timestamps are unpivoted in a single scan."""
    issues = read_issues_excluding_prs(store, scope)
    events = lookup(
        store.read("thread_events").drop("repo_id"),
        issues.select("issue_id", "repo_id"),
        "issue_id",
        "inner",
    )
    stack_args = ", ".join(
        f"'{name}', {timestamp_expr}"
        for name, timestamp_expr in _TIMESTAMP_EXPRS.items()
    )
    issue_timestamps = issues.selectExpr(
        "repo_id", f"stack({len(_TIMESTAMP_EXPRS)}, {stack_args}) AS (measure, time)"
    )
    other_measures = {
        "events": select_repo_days(events, "created_at", scope),
        "first_time_openers": first_activity_days(
            issues, "reporter_id", "created_at", scope
        ),
        "first_time_closers": first_activity_days(
            events.filter("action = 'closed'"), "cntrb_id", "created_at", scope
        ),
    }
    tagged = [
        days.withColumn("measure", lit(name)) for name, days in other_measures.items()
    ]
    return union_all(
        [select_repo_days(issue_timestamps, "time", scope, "measure"), *tagged]
    )


def _comments(store: Store) -> DataFrame:
    return store.read("messages").filter("msg_kind = 'issue'")


def _count_participants(comments: DataFrame, issues: DataFrame) -> DataFrame:
    participants = comments.select("issue_id", "cntrb_id").union(
        issues.select("issue_id", "closer_id")
    )
    counts = participants.groupBy("issue_id").agg(
        count_distinct("cntrb_id").alias("participants")
    )
    return issues.join(counts, "issue_id").select(
        "issue_id", "repo_id", "closer_id", "participants"
    )

"""Contributor metrics: new contributors, retention, activity totals and cross-repository activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    when,
)

from forgepulse.functions.columns import sums
from forgepulse.functions.dates import EPOCH, period_start
from forgepulse.ingest.contributors import compute_current_activity
from forgepulse.metrics.issues import read_issues_excluding_prs
from forgepulse.metrics.series import first_activity_days, with_repo_group
from forgepulse.operators.joins import semi_join, left_join_all, lookup, union_all
from forgepulse.operators.ranking import with_global_row_number
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views import actions
from forgepulse.views.latest import get_latest_snapshots

# SQL condition for each project kind, evaluated in order. The first match wins.
PROJECT_KIND_CONDITIONS = {
    "unknown": "contributors = 0 OR stars IS NULL",
    "club": "contributors > 75 AND stars < 2 * contributors",
    "federation": "contributors > 75 AND stars > 2 * contributors AND stars > 1000",
    "stadium": "contributors < 6 AND stars > 100",
    "toy": "contributors < 6 AND stars < 100",
    "contribMid": "true",
}

# HyperLogLog sketches use 2^SKETCH_BITS registers, for a standard error of about 0.8%.
SKETCH_BITS = 14

# SQL aggregate expressions that compute a contributor's totals from their actions.
TOTAL_AGGREGATES = {
    "commits": "coalesce(sum(file_rows), 0)",
    "issues": "count_if(action = 'issue_opened')",
    "issue_comments": "count_if(action = 'issue_comment')",
    "commit_comments": "count_if(action = 'commit_comment')",
}


def new_contributor_series(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count first-time contributors per repository and day.

    Qualifying actions are opening or closing an issue, and making or commenting on a commit.
    """
    newcomers = newcomer_days(open_store(spark, source), scope)["new_contributors"]
    return newcomers.groupBy("repo_id", "day").agg(count("*").alias("new_contributors"))


def returning_contributors(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    required_actions: int = 4,
    within_days: int = 365,
) -> DataFrame:
    """Count new, returning and drive-by contributors per repository, quarter and first action.

    A new contributor counts as returning if they reach ``required_actions`` within ``within_days`` of their
    first action.
    """
    newcomers = (
        actions.first_contributions(spark, source, scope, required_actions)
        .groupBy("repo_id", "cntrb_id")
        .agg(
            F.min("created_at").alias("arrived"),
            min_by("action", "action_rank").alias("first_action"),
            F.max(
                when(col("action_rank") == required_actions, col("created_at"))
            ).alias("returned"),
        )
    )
    is_returning = f"(returned - arrived <= INTERVAL '{within_days:d}' DAY) IS TRUE"
    return (
        scope.during(newcomers, "arrived")
        .groupBy(
            "repo_id",
            expr("trunc(date(arrived), 'quarter') AS quarter"),
            "first_action",
        )
        .agg(
            count("*").alias("new_contributors"),
            expr(f"count_if({is_returning}) AS returning_contributors"),
            expr(f"count_if(NOT {is_returning}) AS drive_by_contributors"),
        )
    )


def contributor_totals(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count committed file changes, issues, issue comments and commit comments per repository and contributor."""
    store = open_store(spark, source)
    issues = (
        read_issues_excluding_prs(store, scope)
        .filter("reporter_id IS NOT NULL")
        .select("issue_id", "repo_id")
    )
    activity = union_all(
        [
            actions.get_daily_commit_actions(store, scope),
            actions.get_issue_open_actions(store, scope),
            lookup(
                actions.comments(store, "issue"), issues, "issue_id", "inner"
            ).select(*actions.ACTION_COLUMNS),
            actions.commit_comments(store, scope),
        ]
    )
    totals = (
        scope.during(activity.filter("cntrb_id IS NOT NULL"), "created_at")
        .groupBy("repo_id", "cntrb_id")
        .agg(
            *[
                expr(f"{agg_expr} AS {name}")
                for name, agg_expr in TOTAL_AGGREGATES.items()
            ]
        )
        .withColumn("total", expr(" + ".join(TOTAL_AGGREGATES)))
    )
    return semi_join(totals, store.read("repos", scope), "repo_id")


def contributor_breadth(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all repositories, tracked or not, by their event count in known contributors' activity feeds."""
    repo_activity = (
        compute_current_activity(open_store(spark, source))
        .groupBy("repo_git")
        .agg(
            count("*").alias("contributions"),
            count_distinct("cntrb_id").alias("contributors"),
            F.max("created_at").alias("newest_event"),
        )
    )
    return with_global_row_number(
        repo_activity, [desc("contributions"), "repo_git"], "position"
    )


def project_kind(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Classify each repository by its contributor and star counts; see ``PROJECT_KIND_CONDITIONS``.

    All actions with a null contributor ID count as a single contributor.
    """
    store = open_store(spark, source)
    contributors = (
        actions.get_all_actions(store, scope).select("repo_id", "cntrb_id").distinct()
    )
    repo_counts = left_join_all(
        store.read("repos", scope),
        "repo_id",
        contributors.groupBy("repo_id").count(),
        get_latest_snapshots(store.read("repo_info", scope)),
    ).selectExpr(
        "repo_id", "coalesce(count, 0) AS contributors", "stars_count AS stars"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{kind}'"
        for kind, condition in PROJECT_KIND_CONDITIONS.items()
    )
    return repo_counts.withColumn("kind", expr(f"CASE {when_clauses} END"))


def approx_active_contributors(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count comments and events and estimate distinct contributors per repository group, by month, year and all time.

    Each month's contributors are summarized in a HyperLogLog sketch of a few kilobytes. Longer periods
    merge the monthly sketches, so the activity is read once and no contributor IDs are shuffled.
    """
    store = open_store(spark, source)
    messages = store.read("messages", scope).selectExpr(
        "repo_id", "cntrb_id", "msg_timestamp AS created_at"
    )
    activity = messages.union(
        store.read("thread_events", scope).select(*messages.columns)
    )
    attributed_activity = scope.during(
        activity.filter("cntrb_id IS NOT NULL"), "created_at"
    )
    monthly_sketches = (
        with_repo_group(store, attributed_activity)
        .groupBy("repo_group_id", period_start("created_at", "month").alias("month"))
        .agg(
            count("*").alias("actions"),
            hll_sketch_agg("cntrb_id", SKETCH_BITS).alias("sketch"),
        )
    )
    periods = (
        f"'month', month, 'year', trunc(month, 'year'), 'all', DATE '{EPOCH.date()}'"
    )
    return (
        monthly_sketches.selectExpr(
            "*", f"stack(3, {periods}) AS (grain, period_start)"
        )
        .groupBy("repo_group_id", "grain", "period_start")
        .agg(
            *sums("actions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("contributors"),
        )
    )


def newcomer_days(store: Store, scope: Scope) -> dict[str, DataFrame]:
    """Return the ``new_contributors`` measure: each contributor's first activity day per tracked repository."""
    activity = union_all(
        [
            actions.get_issue_open_actions(store, scope),
            actions.join_actions_to_issues(
                store, scope, actions.get_issue_close_actions(store)
            ),
            actions.get_daily_commit_actions(store, scope),
            actions.commit_comments(store, scope),
        ]
    )
    first_activity = first_activity_days(activity, "cntrb_id", "created_at", scope)
    return {
        "new_contributors": semi_join(
            first_activity, store.read("repos", scope), "repo_id"
        )
    }

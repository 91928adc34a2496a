"""Five daily activity metrics per repository, used as input to the anomaly detection jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, expr, lead, lit, row_number, when

from forgepulse.functions.dates import leading_day
from forgepulse.metrics.contributors import newcomer_days
from forgepulse.metrics.issues import read_issues_excluding_prs
from forgepulse.metrics.series import select_repo_days
from forgepulse.operators.joins import semi_join, union_all
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, Store, open_store

METRICS = (
    "issues_new",
    "pull_requests_new",
    "commits",
    "lines_added",
    "new_contributors",
)

# Length of the baseline window, and the number of its trailing days that are checked for anomalies.
HISTORY_DAYS = 1000
RECENT_DAYS = 14


@dataclass(frozen=True)
class HistoryWindow:
    """The lookback window ending on the day before ``as_of``."""

    as_of: datetime

    @property
    def first(self) -> date:
        """The first day of the window."""
        return self.as_of.date() - timedelta(days=HISTORY_DAYS)

    @property
    def first_recent(self) -> date:
        """The first day checked for anomalies."""
        return self.as_of.date() - timedelta(days=RECENT_DAYS)

    @property
    def last(self) -> date:
        """The last complete day before ``as_of``."""
        return self.as_of.date() - timedelta(days=1)


def daily_metric_matrix(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the five metrics for each of the 1000 days before ``as_of``, per repository active in that window.

    Gaps are zero-filled by exploding each active day to cover the adjacent inactive days, so only active
    days are shuffled.
    """
    history = HistoryWindow(as_of)
    repo_window = Window.partitionBy("repo_id").orderBy("active_day")
    fill_start = when(row_number().over(repo_window) == 1, history.first).otherwise(
        col("active_day")
    )
    fill_end = coalesce(lead("active_day").over(repo_window) - 1, lit(history.last))
    return (
        active_days(open_store(spark, source), scope, history)
        .withColumnRenamed("day", "active_day")
        .withColumns({"since": fill_start, "until": fill_end})
        .selectExpr(
            "*",
            "explode(sequence(datediff(since, active_day), datediff(until, active_day))) AS shift",
        )
        .selectExpr(
            "repo_id",
            "active_day + shift AS day",
            *[f"if(shift = 0, {m}, 0) AS {m}" for m in METRICS],
        )
    )


def active_days(store: Store, scope: Scope, history: HistoryWindow) -> DataFrame:
    """Return the five metrics per tracked repository for days in the window where at least one is nonzero."""
    scope = scope.all_time()
    commits = store.read("commits", scope)
    events_by_metric = {
        "issues_new": select_repo_days(
            read_issues_excluding_prs(store, scope), "created_at", scope
        ),
        "pull_requests_new": select_repo_days(
            store.read("pull_requests", scope), "pr_created_at", scope
        ),
        "commits": commits.withColumn(
            "day", leading_day("cmt_committer_date")
        ).dropDuplicates(["repo_id", "day", "cmt_commit_hash"]),
        **newcomer_days(store, scope),
    }
    lines_added = commits.select(
        "repo_id",
        leading_day("cmt_author_date").alias("day"),
        expr("cmt_added lines_added"),
    )
    daily_totals = (
        union_all(
            [
                lines_added,
                *[
                    events.selectExpr("repo_id", "day", f"1 AS {name}")
                    for name, events in events_by_metric.items()
                ],
            ]
        )
        .filter(col("day").between(history.first, history.last))
        .groupBy("repo_id", "day")
        .agg(*[expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in METRICS])
        .filter(" OR ".join(f"{metric} <> 0" for metric in METRICS))
    )
    return semi_join(daily_totals, store.read("repos", scope), "repo_id")


def get_nonzero_daily_values(
    store: Store, scope: Scope, history: HistoryWindow
) -> DataFrame:
    """Return one row per repository, ``metric`` and ``day`` with a nonzero ``value``."""
    daily_values = active_days(store, scope, history).unpivot(
        ["repo_id", "day"], list(METRICS), "metric", "value"
    )
    return daily_values.filter("value <> 0")

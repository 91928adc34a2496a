"""Repository- and group-level metrics: popularity, annual summaries and overall health."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    mode,
    to_date,
)

from forgepulse.dependencies.libyear import compute_current_libyears
from forgepulse.functions.dates import PERIODS, leading_day, timestamp_literal
from forgepulse.metrics.code_size import code_size_and_labor
from forgepulse.metrics.commits import top_committers
from forgepulse.metrics.contributors import project_kind
from forgepulse.metrics.issues import issue_health
from forgepulse.metrics.licenses import license_coverage
from forgepulse.metrics.pull_requests import review_summary
from forgepulse.metrics.series import count_if_per_period, select_repo_days
from forgepulse.operators.joins import left_join_all, lookup
from forgepulse.operators.ranking import first_per_key
from forgepulse.registry.registration import read_all_groups
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently
from forgepulse.settings import REPORT_YEAR
from forgepulse.sources.store import Source, Store, open_store

MESSAGE_KINDS = ("issue", "pull_request", "review", "commit")


def repo_snapshot_series(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each repository's reported counts and metadata per collection date, flagging the latest snapshot."""
    repo_info = open_store(spark, source).read("repo_info", scope)
    snapshots = first_per_key(
        repo_info, ["repo_id", "data_collection_date"], [desc("repo_info_id")]
    )
    latest_dates = repo_info.groupBy("repo_id").agg(
        F.max("data_collection_date").alias("newest")
    )
    return lookup(
        scope.during(snapshots, "data_collection_date"), latest_dates, "repo_id"
    ).selectExpr(
        "repo_id",
        "data_collection_date",
        "stars_count",
        "fork_count",
        "watchers_count",
        "commit_count",
        "default_branch",
        "license",
        "code_of_conduct_file",
        "data_collection_date = newest AS is_latest",
    )


def repo_year_summary(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Summarize each repository's popularity change since the start of ``year``, and that year's merges and commits."""
    store = open_store(spark, source)
    year_scope = Scope(
        begin=datetime(year, 1, 1),
        end=datetime(year + 1, 1, 1) - timedelta(microseconds=1),
    )

    sort_key = "struct(last_updated, repo_info_id)"
    counters = {
        "watchers": "watchers_count",
        "stars": "stars_count",
        "forks": "fork_count",
    }
    change_exprs = [
        f"max_by({c}, {sort_key}) - min_by({c}, {sort_key}) AS {name}_change"
        for name, c in counters.items()
    ]
    snapshots = store.read("repo_info", scope).filter(
        col("last_updated") >= timestamp_literal(year_scope.begin)
    )

    merges = year_scope.during(
        store.read("thread_events", scope).filter("action = 'merged'"), "created_at"
    )
    commits = store.read("commits", scope).withColumn(
        "day", leading_day("cmt_committer_date")
    )
    return left_join_all(
        store.read("repos", scope).select("repo_id"),
        "repo_id",
        snapshots.groupBy("repo_id").agg(*map(expr, change_exprs)),
        merges.groupBy("repo_id").agg(
            count_distinct("pull_request_id").alias("merged")
        ),
        year_scope.during(commits, "day")
        .groupBy("repo_id")
        .agg(
            count("*").alias("commit_rows"),
            count_distinct("cmt_author_name").alias("authors"),
        ),
    ).fillna(0, ["merged", "commit_rows", "authors"])


def repo_health_overview(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Join the issue, review, author, dependency, license and size metrics into one row per repository.

    ``key_authors`` is the number of authors who made 80% of the commits in ``year``. A value is null when
    its metric has no data for the repository.
    """
    store = open_store(spark, source)
    top_authors, libyears = run_concurrently(
        spark,
        lambda: top_committers(spark, store, scope, year),
        lambda: compute_current_libyears(store, scope),
    )
    return left_join_all(
        store.read("repos", scope).select("repo_id", "repo_group_id"),
        "repo_id",
        project_kind(spark, store, scope).select("repo_id", "kind"),
        issue_health(spark, store, scope).select("repo_id", "backlog", "throughput"),
        review_summary(spark, store, scope).select("repo_id", "avg_days_to_merge"),
        license_coverage(spark, store, scope).selectExpr(
            "repo_id", "coverage AS license_coverage"
        ),
        code_size_and_labor(spark, store, scope)
        .filter("level = 'repo'")
        .select("repo_id", "code_lines"),
        top_authors.groupBy("repo_id").agg(expr("count(*) - 1 AS key_authors")),
        libyears.groupBy("repo_id").agg(avg("libyear").alias("avg_libyear")),
    )


def repo_group_overview(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count each group's repositories added in the time window and find their most common primary language.

    Filtering by repository selects its whole group, so the group's other repositories are counted too.
    """
    store = open_store(spark, source)
    groups = read_all_groups(store)
    if scope.repo_ids is not None or scope.repo_group_id is not None:
        groups = groups.join(
            store.read("repos", scope).select("repo_group_id").distinct(),
            "repo_group_id",
        )
    group_stats = (
        scope.during(store.read("repos"), "repo_added")
        .groupBy("repo_group_id")
        .agg(
            count("*").alias("sub_projects"),
            mode("primary_language", deterministic=True).alias("main_language"),
            F.max("repo_added").alias("last_added"),
        )
    )
    return groups.join(group_stats, "repo_group_id", "left").fillna(0, "sub_projects")


def message_activity_series(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Count issue, pull request, review and commit comments, plus their total, per repository and period."""
    messages = (
        open_store(spark, source)
        .read("messages", scope)
        .filter(col("msg_kind").isin(*MESSAGE_KINDS))
    )
    days = (
        scope.during(messages, "msg_timestamp")
        .withColumn("day", to_date("msg_timestamp"))
        .dropna(subset="day")
    )
    conditions = {f"{kind}_comments": f"msg_kind = '{kind}'" for kind in MESSAGE_KINDS}
    return count_if_per_period(days, conditions, periods).withColumn(
        "messages", expr(" + ".join(conditions))
    )


def message_days(store: Store, scope: Scope) -> dict[str, DataFrame]:
    """Map the ``messages`` measure to a DataFrame with one ``(repo_id, day)`` row per message."""
    return {
        "messages": select_repo_days(
            store.read("messages", scope), "msg_timestamp", scope
        )
    }

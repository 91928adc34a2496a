"""Commit and code change metrics.

The time series read commit rows and apply no exclusions. The rankings and yearly reports read the commit
summaries, which omit excluded email addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from forgepulse.functions.columns import once, sums
from forgepulse.functions.dates import (
    PERIODS,
    explode_periods,
    leading_day,
    period_start,
)
from forgepulse.identity.addresses import (
    aliases,
    get_canonical_addresses,
    with_canonical_address,
)
from forgepulse.identity.affiliation import ensure_affiliations
from forgepulse.metrics.series import PERIOD_KEY, first_activity_days, with_repo_group
from forgepulse.operators.joins import union_all
from forgepulse.operators.ranking import top_per_group, with_running_values
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import stage
from forgepulse.settings import REPORT_YEAR
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views.commit_summaries import (
    repo_summaries,
    summarise_date_range,
    aggregate_per_commit,
)

NET_LINES_SQL = "added - removed - whitespace"
OTHER_CONTRIBUTORS = "other_contributors"
WEEKS_PER_YEAR = 52

# Maximum number of periods in a calendar year for each grain.
PERIODS_PER_YEAR = {"month": 12, "week": 53}

_AUTHOR_COLUMNS = ("cmt_author_date", "cmt_author_raw_email")


def code_change_series(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    periods: Sequence[str] = PERIODS,
    per_group: bool = False,
) -> DataFrame:
    """Count commits, lines, committers and first-time authors per repository and period, by author date.

    With ``per_group``, each repository group is treated as a single repository.
    """
    store = open_store(spark, source)
    commits = store.read("commits", scope)
    if not per_group:
        return _count_code_changes(store, commits, scope, periods)
    group_commits = with_repo_group(store, commits).withColumn(
        "repo_id", col("repo_group_id")
    )
    return _count_code_changes(store, group_commits, scope, periods).withColumnRenamed(
        "repo_id", "repo_group_id"
    )


def lines_changed_by_author(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Sum added, deleted and whitespace lines per repository, week, author and employer."""
    store = open_store(spark, source)
    daily = store.read("commits", scope).groupBy(
        "repo_id", *_AUTHOR_COLUMNS, "author_email", "author_affiliation"
    )
    line_counts = daily.agg(*sums("cmt_added", "cmt_removed", "cmt_whitespace"))
    return (
        _with_author_day(ensure_affiliations(store, line_counts, ["author"]), scope)
        .groupBy(
            "repo_id",
            period_start("day", "week").alias("week_start"),
            expr("author_email AS email"),
            expr("author_affiliation AS affiliation"),
        )
        .agg(
            F.sum("cmt_added").alias("additions"),
            F.sum("cmt_removed").alias("deletions"),
            F.sum("cmt_whitespace").alias("whitespace"),
        )
    )


def author_code_development(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Sum commits, added lines and net lines per repository and author across all years."""
    return (
        repo_summaries(open_store(spark, source), "year", scope)
        .groupBy("repo_id", "email")
        .agg(_sum_commits(), F.sum("added").alias("lines_added"), _sum_net_lines())
    )


def annual_commit_totals(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    period: str = "month",
) -> DataFrame:
    """Sum net lines and commits per repository and year for the weeks, months or years overlapping the date range."""
    store = open_store(spark, source)
    if period == "week" and scope != scope.all_time():
        # Filter by day: a week spanning New Year can share its number with a week at the other end of either year.
        begin = scope.begin and str(
            scope.begin.date() - timedelta(scope.begin.weekday())
        )
        end = scope.end and str(scope.end.date() + timedelta(6 - scope.end.weekday()))
        summaries = summarise_date_range(
            store, [period], replace(scope, begin=begin, end=end)
        )
    else:
        summaries = repo_summaries(store, period, scope)
        for bound, operator in ((scope.begin, ">="), (scope.end, "<=")):
            if bound:
                month = bound.month if period == "month" else 0
                summaries = summaries.filter(
                    f"100 * year + period {operator} {100 * bound.year + month}"
                )
    return summaries.groupBy("repo_id", "year").agg(_sum_net_lines(), _sum_commits())


def top_committers(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    year: int | None = None,
    share: float = 0.8,
    per_group: bool = False,
) -> DataFrame:
    """Return the smallest set of authors accounting for ``share`` of the commits per repository and year.

    The remaining authors are aggregated into one extra row. With ``per_group``, authors are ranked within
    repository groups instead.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    store = open_store(spark, source)
    summaries = repo_summaries(store, "year", scope)
    if year is not None:
        summaries = summaries.filter(col("year") == year)
    if per_group:
        summaries = with_repo_group(store, summaries)
    group_keys = ["repo_group_id" if per_group else "repo_id", "year"]

    ranked = with_running_values(
        stage(summaries.groupBy(*group_keys, "email").agg(_sum_commits())),
        group_keys,
        [desc("commits"), "email"],
        position="position",
        before={"earlier": (F.sum, col("commits"))},
        totals={"total": col("commits")},
    ).withColumn("target", F.round(col("total") * lit(Decimal(str(share)))))
    top_authors = ranked.filter("position = 1 OR earlier < target").withColumn(
        "so_far", expr("coalesce(earlier, 0) + commits")
    )
    author_row = "struct(position, email, commits)"
    others_row = f"struct(position + 1 AS position, '{OTHER_CONTRIBUTORS}' AS email, total - so_far AS commits)"
    return top_authors.selectExpr(
        *group_keys,
        f"inline(if(so_far >= target, array({author_row}, {others_row}), array({author_row})))",
    )


def top_repos_by_net_lines(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    year: int = REPORT_YEAR,
    count: int = 10,
) -> DataFrame:
    """Return each group's top repositories by net lines, both all-time and in ``year`` among those added that year.

    The scope's date range filters repositories by the date they were added.
    """
    store = open_store(spark, source)
    yearly = (
        repo_summaries(store, "year", scope)
        .groupBy("repo_id", "year")
        .agg(_sum_net_lines(), _sum_commits())
    )
    is_new = (col("year") == year) & (F.year("repo_added") == year)
    totals = (
        yearly.join(scope.during(store.read("repos"), "repo_added"), "repo_id")
        .withColumn(
            "timeframe",
            explode(when(is_new, lit(["all", "new"])).otherwise(lit(["all"]))),
        )
        .groupBy("timeframe", "repo_group_id", "repo_id")
        .agg(*sums("net", "commits"))
    )
    top_repos = top_per_group(
        totals, ["timeframe", "repo_group_id"], [desc("net"), "repo_id"], count
    )
    return top_repos.select(
        "timeframe", "repo_group_id", "position", "repo_id", "net", "commits"
    )


def calendar_year_commit_grid(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return line and commit counts per repository for every month and week of a year, zero-filling gaps.

    Periods with commits are collected into one map per repository (at most 66 entries) before the zeros are
    filled in, so the dense grid is never shuffled.
    """
    store = open_store(spark, source)
    count_columns = ["added", "removed", "whitespace", "patches"]
    active_periods = (
        repo_summaries(store, [*PERIODS_PER_YEAR, "year"], scope)
        .filter(col("year") == year)
        .groupBy("repo_id", "grain", "period")
        .agg(*sums(*count_columns))
        .groupBy("repo_id")
        .agg(
            collect_list(struct(expr("grain || period"), struct(*count_columns))).alias(
                "cells"
            )
        )
        .withColumn("cells", map_from_entries("cells"))
    )
    period_exprs = [
        f"transform(sequence(1, {last}), p -> ('{grain}' AS grain, p AS period))"
        for grain, last in PERIODS_PER_YEAR.items()
    ]
    grid = (
        store.read("repos", scope)
        .join(active_periods, "repo_id", "left")
        .withColumn(
            "weekly", expr(f"coalesce(cells['year0'].patches, 0) / {WEEKS_PER_YEAR}")
        )
        .selectExpr(
            "repo_id", "cells", "weekly", f"inline(concat({', '.join(period_exprs)}))"
        )
        .withColumn("cell", expr("cells[grain || period]"))
        .select("*", "cell.*")
        .fillna(0, count_columns)
    )
    return grid.selectExpr(
        "repo_id",
        "grain",
        "period",
        "added",
        "removed",
        "whitespace",
        f"{NET_LINES_SQL} AS net",
        "patches AS commits",
        "weekly AS average_weekly_commits",
    )


def employer_contributions(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate added lines, net lines and distinct authors per year, employer and repository group."""
    store = open_store(spark, source)
    return (
        with_repo_group(store, repo_summaries(store, "year", scope))
        .groupBy("year", "affiliation", "repo_group_id")
        .agg(*sums("added"), _sum_net_lines(), count_distinct("email").alias("emails"))
    )


def _count_code_changes(
    store: Store, commits: DataFrame, scope: Scope, periods: Sequence[str]
) -> DataFrame:
    """Count distinct commits and authors separately, since one aggregation would replicate every row per count."""
    authors = with_canonical_address(
        _with_author_day(
            commits.dropDuplicates(["repo_id", *_AUTHOR_COLUMNS, "cmt_author_name"]),
            scope.all_time(),
        ),
        get_canonical_addresses(aliases(store.read("contributors"))),
        "cmt_author_raw_email",
        "email",
    )

    def group_by_period(df: DataFrame, *extra_keys: str) -> GroupedData:
        return df.select("*", explode_periods("day", periods)).groupBy(
            *PERIOD_KEY, *extra_keys
        )

    changes = _with_author_day(
        aggregate_per_commit(commits, "cmt_author_date"), scope
    ).withColumnsRenamed({"cmt_added": "added", "cmt_removed": "removed"})
    partial_counts = [
        group_by_period(changes, "cmt_commit_hash").agg(
            lit(1).alias("commits"), *sums("added", "removed")
        ),
        group_by_period(scope.during(authors, "day"), "cmt_author_name", "email").agg(
            lit(1).alias("committers")
        ),
        group_by_period(first_activity_days(authors, "email", "day", scope)).agg(
            F.count("*").alias("new_authors")
        ),
    ]
    measures = sums("commits", "added", "removed", "committers", "new_authors")
    return (
        union_all(partial_counts)
        .groupBy(*PERIOD_KEY)
        .agg(*measures)
        .fillna(0, "new_authors")
    )


def _with_author_day(commits: DataFrame, scope: Scope) -> DataFrame:
    """Parse the author date into a ``day`` column and keep rows with a valid day in the scope's date range."""
    dated_commits = commits.withColumn("day", once(leading_day("cmt_author_date")))
    return scope.during(dated_commits.filter("day IS NOT NULL"), "day")


def _sum_commits() -> Column:
    return F.sum("patches").alias("commits")


def _sum_net_lines() -> Column:
    return expr(f"sum({NET_LINES_SQL}) AS net")

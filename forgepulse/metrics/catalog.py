"""Catalog of metrics that can be requested by name.

Each query in this package computes a family of related measures in one pass. A named metric selects the
columns and rows it needs from one query; Spark prunes the rest from the plan.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forgepulse.ingest.repo_facts import current_badges
from forgepulse.metrics import (
    commits,
    contributors,
    issues,
    licenses,
    listings,
    pull_requests,
    repositories,
)
from forgepulse.metrics.code_size import code_size_and_labor
from forgepulse.metrics.series import count_per_period
from forgepulse.metrics.series_models import Model, SeriesQuery, weekday_trend
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views.directory import repo_directory


@dataclass(frozen=True)
class Metric:
    """A metric definition: a query with an optional projection (``columns``) and row filter (``where``)."""

    description: str
    query: Callable[..., DataFrame]
    columns: str = "*"
    where: str = "true"

    @property
    def parameters(self) -> list[str]:
        """The query's option names, with ``periods`` exposed as a single ``period``."""
        names = list(inspect.signature(self.query).parameters)[2:]
        return ["period" if name == "periods" else name for name in names]

    def run(self, spark: SparkSession, source: Source, **options: object) -> DataFrame:
        """Run the query with the given options, then apply the metric's filter and projection."""
        if "periods" in inspect.signature(self.query).parameters:
            options["periods"] = [options.pop("period", "day")]
        columns = (
            self.columns.replace("repo_id", "repo_group_id")
            if options.get("per_group")
            else self.columns
        )
        return (
            self.query(spark, source, **options)
            .filter(self.where)
            .select(*columns.split())
        )


@dataclass(frozen=True)
class CountQuery:
    """A query that counts one measure's records per repository and period into the column ``name``."""

    measures: Callable[[Store, Scope], dict[str, DataFrame]]
    name: str

    def days(self, store: Store, scope: Scope) -> DataFrame:
        """Return the repository and day of each record to be counted."""
        return self.measures(store, scope)[self.name]

    def __call__(
        self,
        spark: SparkSession,
        source: Source,
        scope: Scope = FULL_SCOPE,
        period: str = "day",
    ) -> DataFrame:
        return count_per_period(
            {self.name: self.days(open_store(spark, source), scope)}, [period]
        ).drop("grain")


_issue_count = partial(CountQuery, issues.issue_days)
_pull_request_count = partial(CountQuery, pull_requests.pull_request_days)

_ISSUE_METRICS = {
    "issues_new": Metric("Issues opened per period", _issue_count("opened")),
    "issues_closed": Metric("Issues closed per period", _issue_count("closed")),
    "issues_active": Metric("Events on issues per period", _issue_count("events")),
    "issues_first_time_opened": Metric(
        "People opening their first issue", _issue_count("first_time_openers")
    ),
    "issues_first_time_closed": Metric(
        "People closing their first issue", _issue_count("first_time_closers")
    ),
    "open_issues_count": Metric(
        "Open issues by period of creation", _issue_count("still_open")
    ),
    "closed_issues_count": Metric(
        "Closed issues by period of creation", _issue_count("since_closed")
    ),
    "issue_duration": Metric(
        "Seconds and whole days that each closed issue took",
        issues.issue_lifetimes,
        "repo_id issue_id created_at duration_seconds days_to_close",
        "duration_seconds IS NOT NULL",
    ),
    "issues_open_age": Metric(
        "Age in days of each open issue",
        issues.issue_lifetimes,
        "repo_id issue_id created_at open_days",
        "open_days IS NOT NULL",
    ),
    "abandoned_issues": Metric(
        "Open issues not updated this year",
        issues.issue_lifetimes,
        "repo_id issue_id open_days",
        "abandoned",
    ),
    "issue_events": Metric(
        "Events of each issue that has any",
        issues.issue_lifetimes,
        "repo_id issue_id event_count last_event_at open_days",
        "event_count > 0",
    ),
    "issue_participants": Metric(
        "People who closed or commented on each issue", issues.issue_participants
    ),
    "issue_backlog": Metric("Open issues", issues.issue_health, "repo_id backlog"),
    "issue_throughput": Metric(
        "Share of issues that are closed",
        issues.issue_health,
        "repo_id throughput",
        "throughput IS NOT NULL",
    ),
    "average_issue_resolution_time": Metric(
        "Mean seconds to close an issue",
        issues.issue_health,
        "repo_id avg_resolution_seconds",
    ),
    "issues_maintainer_response_duration": Metric(
        "Mean days to an issue's first comment",
        issues.issue_health,
        "repo_id avg_days_to_first_comment",
    ),
    "issue_comments_mean": Metric(
        "Mean and spread of issue comments per day", issues.issue_comment_stats
    ),
}

_PULL_REQUEST_METRICS = {
    "pull_requests_new": Metric(
        "Pull requests opened per period", _pull_request_count("opened")
    ),
    "reviews_accepted": Metric(
        "Pull requests merged per period", _pull_request_count("accepted")
    ),
    "reviews_declined": Metric(
        "Pull requests declined per period", _pull_request_count("declined")
    ),
    "pull_requests_closed_no_merge": Metric(
        "Pull requests closed unmerged per period",
        _pull_request_count("closed_unmerged"),
    ),
    "review_duration": Metric(
        "Days that each merged pull request took", pull_requests.review_durations
    ),
    "review_summary": Metric(
        "Overall acceptance rate and days to merge", pull_requests.review_summary
    ),
    "pull_request_acceptance_rate": Metric(
        "Merges over pull requests made ready",
        pull_requests.pull_request_acceptance_rate,
    ),
    "pull_request_average_times": Metric(
        "Mean times to close, to respond and between responses",
        pull_requests.pull_request_monthly_times,
    ),
    "pull_request_average_commit_counts": Metric(
        "Mean commits per pull request",
        pull_requests.pull_request_monthly_effort,
        where="measure = 'commits'",
    ),
    "pull_request_average_event_counts": Metric(
        "Mean comments and events per pull request",
        pull_requests.pull_request_monthly_effort,
        where="measure <> 'commits'",
    ),
    "pull_request_merged_status_counts": Metric(
        "Merged and rejected pull requests and their duration",
        pull_requests.pull_request_status_counts,
    ),
    "pull_request_first_response": Metric(
        "Days to each first response, outliers marked",
        pull_requests.pull_request_first_response_report,
    ),
}

_COMMIT_METRICS = {
    "code_changes": Metric(
        "Commits per period", commits.code_change_series, "repo_id period_start commits"
    ),
    "code_changes_lines": Metric(
        "Lines added and removed per period",
        commits.code_change_series,
        "repo_id period_start added removed",
    ),
    "committers": Metric(
        "Authors per period",
        commits.code_change_series,
        "repo_id period_start committers",
    ),
    "committers_new": Metric(
        "Authors making their first commit",
        commits.code_change_series,
        "repo_id period_start new_authors",
        "new_authors > 0",
    ),
    "lines_changed_by_author": Metric(
        "Lines per week, author and employer", commits.lines_changed_by_author
    ),
    "annual_commit_counts": Metric(
        "Commits and net lines per year", commits.annual_commit_totals
    ),
    "top_repos_by_net_lines": Metric(
        "Repositories with the most net lines", commits.top_repos_by_net_lines
    ),
    "top_committers": Metric(
        "The fewest authors who made most commits", commits.top_committers
    ),
    "calendar_year_commits": Metric(
        "Commits and lines over a whole year", commits.calendar_year_commit_grid
    ),
    "average_weekly_commits": Metric(
        "A year's commits per week",
        commits.calendar_year_commit_grid,
        "repo_id average_weekly_commits",
        "grain = 'month' AND period = 1",
    ),
    "employer_contributions": Metric(
        "Lines and authors per employer and year", commits.employer_contributions
    ),
}

_CONTRIBUTOR_METRICS = {
    "contributors": Metric(
        "Each contributor's commits, issues and comments",
        contributors.contributor_totals,
    ),
    "contributors_new": Metric(
        "Newcomers per period",
        CountQuery(contributors.newcomer_days, "new_contributors"),
    ),
    "contributors_returning": Metric(
        "Newcomers who came back", contributors.returning_contributors
    ),
    "contributors_active": Metric(
        "Estimated active contributors", contributors.approx_active_contributors
    ),
    "contributors_code_development": Metric(
        "Each author's commits and lines", commits.author_code_development
    ),
    "project_kind": Metric(
        "Club, federation, stadium or toy", contributors.project_kind
    ),
}


def _declared_count_metrics(name: str, column: str) -> dict[str, Metric]:
    query = repositories.repo_snapshot_series
    columns = f"repo_id data_collection_date {column}"
    return {
        name: Metric(f"Declared {name} over time", query, columns),
        column: Metric(f"Currently declared {name}", query, columns, "is_latest"),
    }


_REPOSITORY_METRICS = {
    "repos": Metric("Repositories with their totals", repo_directory),
    "languages": Metric(
        "Each repository's primary language", repo_directory, "repo_id primary_language"
    ),
    "sub_projects": Metric(
        "Repositories in the same group", repositories.repo_group_overview
    ),
    "messages": Metric(
        "Messages per period", CountQuery(repositories.message_days, "messages")
    ),
    **_declared_count_metrics("stars", "stars_count"),
    **_declared_count_metrics("forks", "fork_count"),
    **_declared_count_metrics("watchers", "watchers_count"),
    "repo_info": Metric(
        "Currently declared facts", repositories.repo_snapshot_series, where="is_latest"
    ),
    "aggregate_summary": Metric(
        "A year's popularity, merges and commits", repositories.repo_year_summary
    ),
    "health_overview": Metric(
        "The main metrics side by side", repositories.repo_health_overview
    ),
    "releases": Metric("Published releases", listings.releases, where="NOT tag_only"),
    "tag_only_releases": Metric(
        "Tags without a release", listings.releases, where="tag_only"
    ),
    "clones": Metric("Clones per day", listings.clones),
    "best_practices_badge": Metric("The current best-practice badge", current_badges),
}


def _code_size_metric(description: str, columns: str, level: str = "repo") -> Metric:
    return Metric(
        description, code_size_and_labor, f"repo_id {columns}", f"level = '{level}'"
    )


_CODE_METRICS = {
    "project_languages": _code_size_metric(
        "Files and lines of code per language", "language files code_lines", "language"
    ),
    "project_files": _code_size_metric("Files", "files"),
    "project_lines": _code_size_metric(
        "Lines, in all and per file", "total_lines avg_total_lines"
    ),
    "project_comment_lines": _code_size_metric(
        "Comment lines, in all and per file", "comment_lines avg_comment_lines"
    ),
    "project_blank_lines": _code_size_metric(
        "Blank lines, in all and per file", "blank_lines avg_blank_lines"
    ),
    "project_file_complexity": _code_size_metric(
        "Complexity, in all and per file", "complexity avg_complexity"
    ),
    "labor": _code_size_metric(
        "Estimated hours and cost per language",
        "language labor_hours labor_cost",
        "language",
    ),
    "deps": Metric(
        "Imported names in the last scan",
        partial(listings.last_scanned, table="imports"),
    ),
    "libyear": Metric(
        "Lag of each dependency in years",
        partial(listings.last_scanned, table="libyears"),
    ),
    "license_files": Metric("Files under each licence", licenses.license_files),
    "license_declared": Metric(
        "Licences and their file counts", licenses.license_declared
    ),
    "license_coverage": Metric(
        "Share of files with a licence",
        licenses.license_coverage,
        "repo_id total_files licensed_files coverage",
    ),
    "license_count": Metric(
        "Distinct licences",
        licenses.license_coverage,
        "repo_id license_count has_unlicensed",
    ),
    "bill_of_materials": Metric(
        "Every scanned file with its licences", licenses.license_inventory
    ),
}

FAMILIES = {
    "issues": _ISSUE_METRICS,
    "pull_requests": _PULL_REQUEST_METRICS,
    "commits": _COMMIT_METRICS,
    "contributors": _CONTRIBUTOR_METRICS,
    "repositories": _REPOSITORY_METRICS,
    "code": _CODE_METRICS,
}


def find_metric(name: str) -> Metric:
    """Look up a metric by name."""
    for family in FAMILIES.values():
        if name in family:
            return family[name]
    raise ValueError(f"unknown metric {name!r}; metric_catalog() lists the known ones")


def register_metric(name: str, metric: Metric, family: str = "custom") -> None:
    """Register a custom metric. Its query must accept ``spark``, ``source`` and a ``scope`` keyword argument."""
    if any(name in metrics for metrics in FAMILIES.values()):
        raise ValueError(f"there is a metric named {name!r} already")
    FAMILIES.setdefault(family, {})[name] = metric


def register_series_model(
    name: str, model: Model, columns: str, description: str
) -> None:
    """Register a metric that applies a custom model to each daily time series; see :class:`SeriesQuery`."""
    register_metric(
        name, Metric(description, SeriesQuery(model, columns)), family="models"
    )


register_series_model(
    "weekday_trend",
    weekday_trend,
    columns="total bigint, slope double, rmse double, forecast double",
    description="Trend with weekday levels, and its sum over the next two weeks",
)


def serve_metric(
    spark: SparkSession,
    source: Source,
    name: str,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
    **options: object,
) -> DataFrame:
    """Compute a metric by name. ``options``, such as ``period``, must be among the metric's parameters."""
    metric = find_metric(name)
    if unknown := options.keys() - metric.parameters:
        raise ValueError(
            f"{name} takes {', '.join(metric.parameters)}, but not {', '.join(sorted(unknown))}"
        )
    if "as_of" in metric.parameters:
        options["as_of"] = as_of
    return metric.run(spark, source, scope=scope, **options)


def registered_metric_trends(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute trends and two-week forecasts of each repository's daily measures with the ``weekday_trend`` model."""
    return serve_metric(spark, source, "weekday_trend", scope, as_of)


def metric_catalog(spark: SparkSession) -> DataFrame:
    """Return one row per metric with its name, family, description and parameters."""
    rows = [
        {
            "metric": name,
            "family": family,
            "description": metric.description,
            "parameters": metric.parameters,
        }
        for family, metrics in FAMILIES.items()
        for name, metric in metrics.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))

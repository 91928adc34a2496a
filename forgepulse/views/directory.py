"""Repository and group directory views with all-time totals, plus repository search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    lit,
)

from forgepulse.functions.strings import ascii_lower, packed_hash
from forgepulse.functions.urls import base64_line, without_scheme
from forgepulse.operators.joins import semi_join, left_join_all, lookup
from forgepulse.operators.ranking import with_global_row_number
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.sources.store import Source, Store, open_store

SORT_COLUMNS = ("commits", "issues", "repo_name", "owner", "rg_name", "repo_id")


def repo_directory(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one row per repository with its URL, totals and group size. Totals with no source rows are null."""
    store = open_store(spark, source)
    group_sizes = (
        store.read("repos")
        .groupBy("repo_group_id")
        .agg(count("*").alias("group_repos"))
    )
    repos = lookup(store.read("repos", scope), group_sizes, "repo_group_id")
    url = without_scheme("repo_git")
    return left_join_all(repos, "repo_id", *compute_repo_totals(store, scope)).select(
        "repo_id",
        "repo_name",
        "rg_name",
        "primary_language",
        url.alias("url"),
        base64_line(url).alias("base64_url"),
        "commits_all_time",
        "issues_all_time",
        "pull_requests_all_time",
        "group_repos",
    )


def search_repos(
    spark: SparkSession,
    source: Source,
    search_term: str = "kit",
    sort_by: str = "commits",
    descending: bool = True,
    page: int | None = None,
    page_size: int = 25,
) -> DataFrame:
    """Return sorted, paginated repositories whose name or owner contains ``search_term``, ignoring ASCII case.

    Pages are zero-indexed. If ``page`` is None, all pages are returned.
    """
    if sort_by not in SORT_COLUMNS:
        raise ValueError(
            f"cannot sort by {sort_by!r}; choose one of {', '.join(SORT_COLUMNS)}"
        )
    if page_size < 1:
        raise ValueError("a page holds at least one repository")
    store = open_store(spark, source)
    normalized_term = ascii_lower(lit(search_term))
    matches = (
        store.read("repos")
        .selectExpr(
            "repo_id", "split_part(repo_git, '/', 4) AS owner", "repo_name", "rg_name"
        )
        .filter(
            ascii_lower("repo_name").contains(normalized_term)
            | ascii_lower("owner").contains(normalized_term)
        )
    )
    totals = {
        "commits": _count_commits_per_repo(
            semi_join(store.read("commits"), matches, "repo_id"), "commits"
        )
    }
    if sort_by == "issues":
        totals["issues"] = _count_issues_per_repo(store.read("issues"), "issues")
    matches_with_totals = left_join_all(matches, "repo_id", *totals.values()).fillna(
        0, list(totals)
    )

    sort_order = [
        desc_nulls_last(sort_by) if descending else asc_nulls_last(sort_by),
        "repo_id",
    ]
    paginated = (
        with_global_row_number(matches_with_totals, sort_order, "position")
        .withColumn("page", expr(f"(position - 1) DIV {page_size:d}"))
        .withColumn(
            "has_next_page",
            (col("page") + 1) * page_size < matches.select(count("*")).scalar(),
        )
        .select(
            "repo_id",
            "owner",
            "repo_name",
            "commits",
            "position",
            "page",
            "has_next_page",
        )
    )
    return paginated if page is None else paginated.filter(col("page") == page)


def user_group_repos(
    spark: SparkSession, source: Source, login: str | None = None
) -> DataFrame:
    """Return the repositories in user-defined groups, optionally filtered to one user by ``login``.

    Reads the account tables ``users``, ``user_groups`` and ``user_repos``. ``group_repos`` is the size of
    the row's group.
    """
    store = open_store(spark, source)
    users = store.read("users")
    if login is not None:
        users = users.filter(col("login_name") == login)
    repos = store.read("repos").select("repo_id", "repo_name", "repo_git")
    memberships = lookup(store.read("user_repos").distinct(), repos, "repo_id", "inner")
    group_sizes = memberships.groupBy("group_id").agg(count("*").alias("group_repos"))
    groups = lookup(store.read("user_groups"), users, "user_id", "inner").join(
        group_sizes, "group_id"
    )
    return lookup(memberships, groups, "group_id", "inner").select(
        "user_id",
        "login_name",
        "group_id",
        "group_name",
        "repo_id",
        "repo_name",
        "repo_git",
        "group_repos",
    )


def compute_repo_totals(store: Store, scope: Scope = FULL_SCOPE) -> list[DataFrame]:
    """Return three DataFrames of counts by ``repo_id``: distinct commits, non-PR issues and pull requests."""
    pull_requests = store.read("pull_requests", scope)
    return [
        _count_commits_per_repo(store.read("commits", scope), "commits_all_time"),
        _count_issues_per_repo(store.read("issues", scope), "issues_all_time"),
        pull_requests.groupBy("repo_id").agg(
            count("*").alias("pull_requests_all_time")
        ),
    ]


def _count_commits_per_repo(commits: DataFrame, output_col: str) -> DataFrame:
    return commits.groupBy("repo_id").agg(
        count_distinct(packed_hash("cmt_commit_hash")).alias(output_col)
    )


def _count_issues_per_repo(issues: DataFrame, output_col: str) -> DataFrame:
    return (
        issues.filter("pull_request IS NULL")
        .groupBy("repo_id")
        .agg(count("*").alias(output_col))
    )

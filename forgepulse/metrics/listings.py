"""Listing and pagination queries over the repository data stored by the loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from forgepulse.operators.joins import semi_join, union_all
from forgepulse.operators.paging import paginate, get_page_after
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.sources.store import Source, open_store

# Browsable tables, each mapped to the unique key used for pagination.
BROWSABLE_TABLE_KEYS = {
    "repos": "repo_id",
    "contributors": "cntrb_id",
    "commits": "cmt_id",
    "issues": "issue_id",
    "pull_requests": "pull_request_id",
    "messages": "msg_id",
}

# Tables that are also paginated per repository.
PER_REPO_TABLES = ("issues", "pull_requests", "messages")


def releases(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """List releases and tags without a release, dated by publication time with a fallback to creation time."""
    releases_df = open_store(spark, source).read("releases", scope)
    scoped_df = scope.during(
        releases_df.withColumn("time", coalesce("published_at", "created_at")), "time"
    )
    return scoped_df.select(
        "repo_id",
        "release_id",
        "tag_only",
        "name",
        "description",
        "tag_name",
        "author",
        "time",
    )


def clones(spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE) -> DataFrame:
    """List the stored daily clone counts."""
    clones_df = scope.during(
        open_store(spark, source).read("clones", scope), "clone_time"
    )
    return clones_df.select("repo_id", "clone_time", "count_clones", "unique_clones")


def last_scanned(
    spark: SparkSession, source: Source, table: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the ``imports`` or ``libyears`` rows from each repository's latest scan."""
    df = open_store(spark, source).read(table, scope)
    latest_scan_dates = df.groupBy("repo_id").agg(F.max("scan_date").alias("scan_date"))
    return semi_join(df, latest_scan_dates, latest_scan_dates.columns)


def browse(
    spark: SparkSession,
    source: Source,
    table: str,
    scope: Scope = FULL_SCOPE,
    after: int | str | None = None,
    size: int = 100,
) -> DataFrame:
    """Return up to ``size`` rows following the ``after`` cursor, with ``next_cursor`` and ``has_next_page``."""
    if table not in BROWSABLE_TABLE_KEYS:
        raise ValueError(
            f"cannot browse {table!r}; choose one of {', '.join(BROWSABLE_TABLE_KEYS)}"
        )
    return get_page_after(
        open_store(spark, source).read(table, scope),
        BROWSABLE_TABLE_KEYS[table],
        after,
        size,
    )


def page_by_key(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Paginate every browsable table, as well as each repository's threads and messages.

    Each page includes its number, its keys as strings, and the :func:`browse` cursors for it and the next page.
    """
    store = open_store(spark, source)

    def read_listing_keys(table: str) -> DataFrame:
        key = BROWSABLE_TABLE_KEYS[table]
        stack_args = (
            "2, 'all', bigint(NULL), 'repo', repo_id"
            if table in PER_REPO_TABLES
            else "1, 'all', bigint(NULL)"
        )
        return store.read(table).selectExpr(
            f"'{table}' AS entity",
            f"stack({stack_args}) AS (scope, repo_id)",
            f"if(typeof({key}) = 'string', NULL, try_cast({key} AS bigint)) AS number",
            f"string({key}) AS key",
        )

    return paginate(
        union_all(map(read_listing_keys, BROWSABLE_TABLE_KEYS)),
        ["entity", "scope", "repo_id"],
        ["number", "key"],
        size,
    )

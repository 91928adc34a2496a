"""Parse and validate raw API pages and scanner output against declared schemas.

A page is valid if its status is 200, its required key columns are non-null, and its body is well-formed JSON
of the declared top-level type. Invalid pages are not dropped here. They are returned with a rejection reason
in the ``problem`` column so that loaders can quarantine them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    json_array_length,
    lit,
    struct,
    when,
)

from forgepulse.functions.columns import ColumnOrName
from forgepulse.operators.joins import union_all
from forgepulse.session import stage

PAGE_ORDER = ("fetched_at", "payload_id")

# Columns that record an item's source and its rejection reason, if any.
LINEAGE_COLUMNS = ("payload_id", "kind", "fetched_at", "position", "problem")


@dataclass(frozen=True)
class PageKind:
    """The body schema (``shape``) and required key columns (``about``) for a kind of page."""

    shape: str
    about: tuple[str, ...] = ("repo_id",)


HUB_USER_TYPE = "struct<id: bigint, login: string, type: string>"
LAB_USER_TYPE = "struct<id: bigint, username: string>"
_LABELS_TYPE = "array<struct<id: bigint, name: string, color: string>>"
_BRANCH_TYPE = "struct<label: string, sha: string>"
_COUNT_TYPE = "struct<totalCount: bigint>"
_TIMESTAMP_FIELDS = "created_at: string, updated_at: string, closed_at: string"
_LAB_THREAD_FIELDS = f"id: bigint, iid: bigint, title: string, description: string, state: string, author: {LAB_USER_TYPE}"
_PULL_REQUEST_KEY = ("repo_id", "subject")
_SUBJECT_KEY = ("subject",)

PAGE_KINDS = {
    "issues": PageKind(
        f"""array<struct<id: bigint, number: bigint, title: string, body: string, state: string,
        user: {HUB_USER_TYPE}, labels: {_LABELS_TYPE}, assignees: array<{HUB_USER_TYPE}>, comments: bigint, {_TIMESTAMP_FIELDS},
        pull_request: struct<url: string>>>"""
    ),
    "pulls": PageKind(
        f"""array<struct<id: bigint, number: bigint, title: string, state: string, user: {HUB_USER_TYPE},
        author_association: string, labels: {_LABELS_TYPE}, assignees: array<{HUB_USER_TYPE}>,
        requested_reviewers: array<{HUB_USER_TYPE}>, head: {_BRANCH_TYPE}, base: {_BRANCH_TYPE}, {_TIMESTAMP_FIELDS},
        merged_at: string, merge_commit_sha: string>>"""
    ),
    "comments": PageKind(
        f"""array<struct<id: bigint, html_url: string, issue_url: string, user: {HUB_USER_TYPE}, body: string,
        created_at: string>>"""
    ),
    "events": PageKind(
        f"""array<struct<id: bigint, event: string, actor: {HUB_USER_TYPE}, created_at: string,
        issue: struct<number: bigint, pull_request: struct<url: string>>>>"""
    ),
    "reviews": PageKind(
        f"array<struct<id: bigint, user: {HUB_USER_TYPE}, state: string, body: string, submitted_at: string>>",
        _PULL_REQUEST_KEY,
    ),
    "review_comments": PageKind(
        f"""array<struct<id: bigint, pull_request_review_id: bigint, user: {HUB_USER_TYPE}, body: string,
        path: string, line: bigint, created_at: string>>"""
    ),
    "pull_commits": PageKind(
        "array<struct<sha: string, commit: struct<message: string>>>", _PULL_REQUEST_KEY
    ),
    "pull_files": PageKind(
        "array<struct<path: string, additions: bigint, deletions: bigint>>",
        _PULL_REQUEST_KEY,
    ),
    "lab_issues": PageKind(f"array<struct<{_LAB_THREAD_FIELDS}, {_TIMESTAMP_FIELDS}>>"),
    "lab_merge_requests": PageKind(
        f"array<struct<{_LAB_THREAD_FIELDS}, {_TIMESTAMP_FIELDS}, merged_at: string, merge_commit_sha: string>>"
    ),
    "lab_notes": PageKind(
        f"""array<struct<id: bigint, noteable_type: string, noteable_iid: bigint, author: {LAB_USER_TYPE},
        body: string, created_at: string>>"""
    ),
    "lab_events": PageKind(
        """array<struct<id: bigint, target_type: string, target_iid: bigint, action_name: string,
        created_at: string>>"""
    ),
    "lab_commits": PageKind(
        "array<struct<id: string, message: string>>", _PULL_REQUEST_KEY
    ),
    "lab_changes": PageKind(
        "array<struct<old_path: string, diff: string>>", _PULL_REQUEST_KEY
    ),
    "releases": PageKind(
        """array<struct<id: string, name: string, tagName: string, description: string,
        author: struct<name: string, company: string>, createdAt: string, publishedAt: string,
        isDraft: boolean>>"""
    ),
    "tags": PageKind("""array<struct<id: string, name: string,
        target: struct<tagger: struct<name: string, email: string, date: string>>>>"""),
    "repo_info": PageKind(
        f"""struct<updatedAt: string, forkCount: bigint, isArchived: boolean,
        parent: struct<nameWithOwner: string>, licenseInfo: struct<name: string>,
        defaultBranchRef: struct<name: string, target: struct<history: {_COUNT_TYPE}>>, stargazers: {_COUNT_TYPE},
        watchers: {_COUNT_TYPE}, issue_count: {_COUNT_TYPE}, pr_count: {_COUNT_TYPE}, pr_merged: {_COUNT_TYPE}>"""
    ),
    "repo_check": PageKind("struct<full_name: string>"),
    "clones": PageKind(
        "struct<clones: array<struct<timestamp: string, count: bigint, uniques: bigint>>>"
    ),
    "badge": PageKind(
        """array<struct<id: bigint, name: string, repo_url: string, badge_level: string,
        tiered_percentage: bigint, achieve_passing_status: string, achieve_silver_status: string>>"""
    ),
    # Keep each check as a raw JSON string to preserve any extra fields a scanner adds.
    "scorecard": PageKind("struct<score: double, checks: array<string>>"),
    "code_stats": PageKind(
        """array<struct<Files: array<struct<Language: string, Location: string, Filename: string,
        Lines: bigint, Code: bigint, Comment: bigint, Blank: bigint, Complexity: bigint>>>>"""
    ),
    "user_events": PageKind(
        "array<struct<id: string, type: string, repo: struct<name: string, url: string>, created_at: string>>",
        _SUBJECT_KEY,
    ),
    "user_search": PageKind(
        "struct<items: array<struct<id: bigint, login: string, score: double>>>",
        _SUBJECT_KEY,
    ),
    "pypi": PageKind(
        """struct<info: struct<version: string>,
        releases: map<string, array<struct<upload_time_iso_8601: string>>>>""",
        _SUBJECT_KEY,
    ),
    "npm": PageKind(
        "struct<`dist-tags`: struct<latest: string>, versions: map<string, string>, time: map<string, string>>",
        _SUBJECT_KEY,
    ),
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_body(body: ColumnOrName, schema: str) -> Column:
    """Return a single-row generator of ``doc`` (null on schema mismatch) and ``complete`` (true for valid JSON).

    ``from_json`` alone coerces an object to a single-element array and ignores trailing text. Wrapping the body
    in an object that ends with a sentinel field catches both cases, unless the trailing text is a valid
    continuation of that object. Such text cannot also continue an array, so the body is first validated as the
    sole element of an array. Using a generator keeps downstream filters from parsing the JSON again.
    """
    is_single_value = json_array_length(concat(lit("["), body, lit("]"))) == 1
    wrapped_json = when(
        is_single_value, concat(lit('{"doc":'), body, lit(',"complete":true}'))
    ).otherwise("{}")
    return inline(
        array(
            from_json(
                wrapped_json, f"doc {schema}, complete boolean", _STRICT_JSON_OPTIONS
            )
        )
    )


def filter_pages_by_kind(payloads: DataFrame, *kinds: str) -> DataFrame:
    """Filter pages to the given kinds without parsing them."""
    return payloads.filter(col("kind").isin(*kinds))


def parse_pages(
    payloads: DataFrame, kinds: str | Sequence[str], schema: str | None = None
) -> DataFrame:
    """Parse pages of the given kinds, adding ``doc`` (parsed body) and ``problem`` (null for valid pages).

    Pass a common ``schema`` to parse several kinds in one pass.
    """
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if is_parsed(payloads):
        (kind,) = kinds
        return (
            filter_pages_by_kind(payloads, kind)
            .withColumn("doc", col("docs")[kind])
            .drop("docs")
        )
    missing_key_clauses = " ".join(
        f"WHEN {key_col} IS NULL AND kind = '{kind}' THEN 'missing_{key_col}'"
        for kind in kinds
        for key_col in PAGE_KINDS[kind].about
    )
    problem_expr = f"""CASE WHEN status <> 200 THEN concat('status_', status) {missing_key_clauses}
        WHEN complete IS NOT TRUE THEN 'invalid_json' WHEN doc IS NULL THEN 'wrong_shape' END AS problem"""
    parsed_df = filter_pages_by_kind(payloads, *kinds).select(
        "*", parse_body("body", schema or PAGE_KINDS[kinds[0]].shape)
    )
    return parsed_df.selectExpr("* EXCEPT (complete)", problem_expr)


def parsed_once(payloads: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Parse and stage pages of several kinds. The result can be passed as ``payloads`` to single-kind readers."""
    parsed_dfs = [
        parse_pages(payloads, kind).withColumn("docs", struct(col("doc").alias(kind)))
        for kind in kinds
    ]
    return stage(union_all(df.drop("body", "doc") for df in parsed_dfs), compact=True)


def is_parsed(payloads: DataFrame) -> bool:
    """Return whether ``payloads`` was produced by :func:`parsed_once`."""
    return "docs" in payloads.columns


def good_pages(payloads: DataFrame, kind: str) -> DataFrame:
    """Parse pages of the given kind and return only the valid ones."""
    return accepted(parse_pages(payloads, kind))


def explode_page_items(pages: DataFrame, items_expr: str = "doc") -> DataFrame:
    """Explode valid pages into one row per non-null ``item`` with its ``position``; keep one row per invalid page.

    ``items_expr`` is the SQL expression for the array to explode. If a page has a ``retried`` array, only the
    items at those positions are returned.
    """
    exploded_df = pages.selectExpr(
        "*",
        f"posexplode_outer(if(problem IS NULL, {items_expr}, NULL)) AS (position, item)",
    )
    if "retried" in pages.columns:
        exploded_df = exploded_df.filter(
            "retried IS NULL OR array_contains(retried, position)"
        )
    return exploded_df.drop("body", "doc").filter(
        "item IS NOT NULL OR problem IS NOT NULL"
    )


def read_items(payloads: DataFrame, kind: str, items_expr: str = "doc") -> DataFrame:
    """Return the items and invalid pages of the given kind; see :func:`explode_page_items`."""
    return explode_page_items(parse_pages(payloads, kind), items_expr)


def read_items_requiring_id(payloads: DataFrame, kind: str) -> DataFrame:
    """Return the items and invalid pages of the given kind, flagging items with a null ``id`` as invalid."""
    return flag_invalid_rows(read_items(payloads, kind), missing_id="item.id IS NULL")


def flag_invalid_rows(df: DataFrame, **conditions: str) -> DataFrame:
    """Set ``problem`` to the name of the first matching SQL condition, unless it is already set."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return df.withColumn("problem", expr(f"coalesce(problem, CASE {when_clauses} END)"))


def accepted(df: DataFrame) -> DataFrame:
    """Filter to valid rows and drop the ``problem`` column."""
    return df.filter("problem IS NULL").drop("problem")

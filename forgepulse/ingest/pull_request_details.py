"""Loaders for pull request details: reviews, review comments, commits and changed files.

Legacy ``pull_requests`` rows store reviews and commit hashes as nested arrays. Newly loaded records go to
flat tables instead, so that a pull request does not have to fit in a single row. Readers combine both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract, zeroifnull

from forgepulse.functions.dates import utc_time
from forgepulse.functions.keys import contributor_key
from forgepulse.functions.strings import clean_fetched_text, strip_nul_chars
from forgepulse.ingest.merging import IS_NEW_EXPR, merge_items, filter_upserted_rows
from forgepulse.ingest.threads import hub_pull_requests, lab_pull_requests
from forgepulse.operators.joins import anti_join, lookup, union_all
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.settings import HUB
from forgepulse.sources.pages import (
    LINEAGE_COLUMNS,
    read_items_requiring_id,
    read_items,
    flag_invalid_rows,
)
from forgepulse.sources.store import Source, Store, open_store

PULL_REQUEST_KEY = ("repo_id", "pr_src_number")

# Matches a diff's first hunk header, capturing the line counts before and after the change.
FIRST_HUNK_PATTERN = r"^@@ -\d+,(\d+) \+\d+,(\d+) @@"

_PR_NUMBER_EXPR = "try_cast(subject AS bigint) AS pr_src_number"


def load_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert review pages into ``pull_request_reviews``, and return the reviews they touched."""
    store = open_store(spark, source)
    payloads = store.read("payloads")
    merge_items(store, "pull_requests", hub_pull_requests(payloads))
    return filter_upserted_rows(merge_reviews(store, payloads)).selectExpr(
        "pr_review_src_id",
        *PULL_REQUEST_KEY,
        "cntrb_id",
        "pr_review_state",
        "pr_review_body",
        "pr_review_submitted_at",
        IS_NEW_EXPR,
    )


def load_review_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Load reviews, then upsert their inline comments into ``messages`` and return the upserted comments."""
    store = open_store(spark, source)
    load_reviews(spark, store)
    return filter_upserted_rows(
        merge_review_comments(store, store.read("payloads"))
    ).selectExpr(
        "platform_msg_id",
        "repo_id",
        "pr_review_src_id",
        "cntrb_id",
        "msg_text",
        "msg_timestamp",
        "file_path",
        "line",
        IS_NEW_EXPR,
    )


def load_pull_request_commits(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert GitHub and GitLab commit lists into ``pull_request_commits`` and return the table.

    Existing commit hashes are never deleted.
    """
    store = open_store(spark, source)
    payloads = store.read("payloads")
    merge_all_pull_requests(store, payloads)
    return merge_commit_lists(store, payloads).selectExpr(
        *PULL_REQUEST_KEY, "sha", "message", IS_NEW_EXPR
    )


def load_pull_request_files(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert GitHub and GitLab changed files into ``pull_request_files`` and return the table."""
    store = open_store(spark, source)
    payloads = store.read("payloads")
    merge_all_pull_requests(store, payloads)
    return merge_changed_files(store, payloads).select(
        *PULL_REQUEST_KEY, "file_path", "additions", "deletions"
    )


def merge_all_pull_requests(store: Store, payloads: DataFrame) -> DataFrame:
    """Upsert GitHub and GitLab pull requests in a single write."""
    return merge_items(
        store,
        "pull_requests",
        union_all([hub_pull_requests(payloads), lab_pull_requests(payloads)]),
    )


def merge_reviews(store: Store, payloads: DataFrame) -> DataFrame:
    """Merge the reviews of stored pull requests with the existing flat and nested reviews."""
    reviews = read_items_requiring_id(payloads, "reviews").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        expr(_PR_NUMBER_EXPR),
        expr("item.id AS pr_review_src_id"),
        contributor_key(HUB, "item.user.id").alias("cntrb_id"),
        expr("item.state AS pr_review_state"),
        clean_fetched_text("item.body").alias("pr_review_body"),
        utc_time("item.submitted_at").alias("pr_review_submitted_at"),
    )
    linked = _link_to_pull_requests(store, reviews)
    return merge_items(
        store, "pull_request_reviews", linked, stored=_get_reviews_with_source_id(store)
    )


def merge_review_comments(store: Store, payloads: DataFrame) -> DataFrame:
    """Upsert the comments of stored reviews into ``messages``, linked to their review and pull request."""
    comments = read_items_requiring_id(payloads, "review_comments").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        lit(HUB).alias("platform_id"),
        expr("item.id AS platform_msg_id"),
        lit("review").alias("msg_kind"),
        expr("item.pull_request_review_id AS pr_review_src_id"),
        contributor_key(HUB, "item.user.id").alias("cntrb_id"),
        clean_fetched_text("item.body").alias("msg_text"),
        utc_time("item.created_at").alias("msg_timestamp"),
        expr("item.path AS file_path"),
        "item.line",
    )
    reviews = _get_reviews_with_source_id(store).select(
        "pr_review_src_id", "pull_request_id"
    )
    linked = flag_invalid_rows(
        lookup(comments, reviews, "pr_review_src_id"),
        unknown_review="pull_request_id IS NULL",
    )
    return merge_items(store, "messages", linked)


def merge_commit_lists(store: Store, payloads: DataFrame) -> DataFrame:
    """Merge the commits of stored pull requests with the existing flat and nested commits."""

    def parse_commits(kind: str, sha_col: str, message_col: str) -> DataFrame:
        return read_items(payloads, kind).select(
            *LINEAGE_COLUMNS,
            "repo_id",
            expr(_PR_NUMBER_EXPR),
            col(sha_col).alias("sha"),
            strip_nul_chars(message_col).alias("message"),
        )

    commits = parse_commits(
        "pull_commits", "item.sha", "item.commit.message"
    ).unionByName(parse_commits("lab_commits", "item.id", "item.message"))
    linked = _link_to_pull_requests(
        store, flag_invalid_rows(commits, missing_sha="sha IS NULL")
    ).drop("pull_request_id")
    nested_commits = (
        store.read("pull_requests")
        .selectExpr(*PULL_REQUEST_KEY, "explode(array_compact(commit_shas)) AS sha")
        .distinct()
    )
    flat_commits = store.read("pull_request_commits")
    existing = union_all(
        [flat_commits, anti_join(nested_commits, flat_commits, nested_commits.columns)]
    )
    return merge_items(store, "pull_request_commits", linked, stored=existing)


def merge_changed_files(store: Store, payloads: DataFrame) -> DataFrame:
    """Upsert the changed files of stored pull requests.

    GitLab returns a diff instead of line counts, so its counts are taken from the first hunk header.
    """

    def extract_hunk_line_count(group_index: int) -> Column:
        return zeroifnull(
            regexp_extract("item.diff", FIRST_HUNK_PATTERN, group_index).try_cast(
                "bigint"
            )
        )

    common_columns = [*LINEAGE_COLUMNS, "repo_id", expr(_PR_NUMBER_EXPR)]
    hub_files = read_items(payloads, "pull_files").select(
        *common_columns,
        expr("item.path AS file_path"),
        "item.additions",
        "item.deletions",
    )
    lab_files = read_items(payloads, "lab_changes").select(
        *common_columns,
        expr("item.old_path AS file_path"),
        extract_hunk_line_count(2).alias("additions"),
        extract_hunk_line_count(1).alias("deletions"),
    )
    files = _link_to_pull_requests(
        store,
        flag_invalid_rows(
            hub_files.unionByName(lab_files), missing_path="file_path IS NULL"
        ),
    )
    return merge_items(store, "pull_request_files", files.drop("pull_request_id"))


def get_all_reviews(store: Store, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return the rows of ``pull_request_reviews`` plus the reviews that only exist nested in ``pull_requests``."""
    nested_reviews = store.read("pull_requests", scope).selectExpr(
        "pull_request_id", *PULL_REQUEST_KEY, "inline(array_compact(reviews))"
    )
    flat_reviews = store.read("pull_request_reviews", scope)
    return union_all(
        [flat_reviews, anti_join(nested_reviews, flat_reviews, "pr_review_src_id")]
    )


def get_additional_commit_hashes(store: Store, pull_requests: DataFrame) -> DataFrame:
    """Return one row per given pull request and loaded ``sha`` that is missing from its ``commit_shas`` array."""
    flat_commits = store.read("pull_request_commits").select(*PULL_REQUEST_KEY, "sha")
    joined = lookup(flat_commits, pull_requests, PULL_REQUEST_KEY, "inner")
    return joined.filter("array_contains(commit_shas, sha) IS NOT TRUE")


def _get_reviews_with_source_id(store: Store) -> DataFrame:
    return (
        get_all_reviews(store)
        .filter("pr_review_src_id IS NOT NULL")
        .dropDuplicates(["pr_review_src_id"])
    )


def _link_to_pull_requests(store: Store, items: DataFrame) -> DataFrame:
    grouped_prs = store.read("pull_requests").groupBy(*PULL_REQUEST_KEY)
    linked = lookup(
        items,
        grouped_prs.agg(F.min("pull_request_id").alias("pull_request_id")),
        PULL_REQUEST_KEY,
    )
    return flag_invalid_rows(linked, unknown_pull_request="pull_request_id IS NULL")

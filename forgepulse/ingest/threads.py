"""Loaders for issues and pull requests (collectively, threads) from GitHub and GitLab."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, expr, transform, when

from forgepulse.functions.dates import utc_time
from forgepulse.functions.keys import contributor_key
from forgepulse.functions.strings import clean_fetched_text, strip_nul_chars
from forgepulse.ingest.merging import (
    IS_NEW_EXPR,
    deduplicate_within_page,
    load_valid_items,
    merge_items,
    merge_sound_items,
    filter_upserted_rows,
)
from forgepulse.operators.joins import semi_join, lookup, union_all
from forgepulse.session import run_concurrently
from forgepulse.settings import HUB, LAB
from forgepulse.sources.pages import (
    LINEAGE_COLUMNS,
    read_items_requiring_id,
    is_parsed,
    flag_invalid_rows,
)
from forgepulse.sources.store import Source, Store, open_store

THREAD_KEY = ("repo_id", "thread_kind", "thread_number")

# Foreign keys from a comment or event to its thread. Exactly one of them is non-null.
THREAD_ID_COLUMNS = ("issue_id", "pull_request_id")

CHILD_TABLES = {
    "label": "thread_labels",
    "assignee": "thread_assignees",
    "reviewer": "thread_review_requests",
}


def load_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the hub's issue pages into ``issues``, and return every issue with whether it is new."""
    store = open_store(spark, source)
    return merge_items(store, "issues", hub_issues(store.read("payloads"))).selectExpr(
        "repo_id",
        "issue_src_id",
        "issue_number",
        "reporter_id",
        "issue_title",
        "issue_body",
        "issue_state",
        "comment_count",
        "created_at",
        "updated_at",
        "closed_at",
        IS_NEW_EXPR,
    )


def load_pull_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert GitHub pull request pages into ``pull_requests`` and return all pull requests."""
    store = open_store(spark, source)
    return merge_items(
        store, "pull_requests", hub_pull_requests(store.read("payloads"))
    ).selectExpr(
        "repo_id",
        "pr_src_id",
        "pr_src_number",
        "cntrb_id",
        "pr_src_title",
        "pr_src_state",
        "pr_src_author_association",
        "pr_created_at",
        "pr_updated_at",
        "pr_closed_at",
        "pr_merged_at",
        "pr_merge_commit_sha",
        "pr_head.sha AS head_sha",
        "pr_base.sha AS base_sha",
        "pr_base.label AS base_label",
        IS_NEW_EXPR,
    )


def load_lab_threads(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert GitLab issues and merge requests into ``issues`` and ``pull_requests``; return the upserted rows."""
    store = open_store(spark, source)
    issues, pull_requests = merge_threads(store, store.read("payloads"), LAB)
    upserted_issues = filter_upserted_rows(issues).selectExpr(
        "repo_id",
        "'issue' AS thread_kind",
        "issue_src_id AS src_id",
        "issue_number AS thread_number",
        "reporter_id AS cntrb_id",
        "issue_title AS title",
        "issue_state AS state",
        "created_at",
        "updated_at",
        "closed_at",
        "NULL AS merged_at",
        IS_NEW_EXPR,
    )
    upserted_pull_requests = filter_upserted_rows(pull_requests).selectExpr(
        "repo_id",
        "'pull_request' AS thread_kind",
        "pr_src_id AS src_id",
        "pr_src_number AS thread_number",
        "cntrb_id",
        "pr_src_title AS title",
        "pr_src_state AS state",
        "pr_created_at AS created_at",
        "pr_updated_at AS updated_at",
        "pr_closed_at AS closed_at",
        "pr_merged_at AS merged_at",
        IS_NEW_EXPR,
    )
    return upserted_issues.unionByName(upserted_pull_requests)


def load_thread_children(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the labels, assignees and review requests of GitHub threads, and return the union of the three tables.

    Child rows are never deleted, even if a later page no longer lists them.
    """
    store = open_store(spark, source)

    def merge_child_table(children: DataFrame, kind: str) -> DataFrame:
        return merge_sound_items(
            store, CHILD_TABLES[kind], children.filter(col("child_kind") == kind)
        )

    def merge_all_child_tables(children: DataFrame) -> DataFrame:
        return union_all(
            run_concurrently(
                spark,
                *[partial(merge_child_table, children, kind) for kind in CHILD_TABLES],
            )
        )

    merged = load_valid_items(
        store,
        "thread_children",
        thread_children(store.read("payloads")),
        merge_all_child_tables,
    )
    return merged.select(
        "repo_id",
        "thread_kind",
        "thread_src_id",
        "child_kind",
        "child_src_id",
        "name",
        "color",
        "cntrb_id",
    )


def merge_threads(store: Store, payloads: DataFrame, platform: int) -> list[DataFrame]:
    """Upsert a platform's issues and pull requests, and return the two updated tables."""
    parsers_by_platform = {
        HUB: (hub_issues, hub_pull_requests),
        LAB: (lab_issues, lab_pull_requests),
    }
    parse_issues, parse_pull_requests = parsers_by_platform[platform]
    return run_concurrently(
        store.spark,
        lambda: merge_items(
            store, "issues", parse_issues(payloads), staged=is_parsed(payloads)
        ),
        lambda: merge_items(
            store,
            "pull_requests",
            parse_pull_requests(payloads),
            staged=is_parsed(payloads),
        ),
    )


def get_referenced_threads(
    issues: DataFrame, pull_requests: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per thread that ``items`` reference by ``THREAD_KEY``, with its ``THREAD_ID_COLUMNS``."""
    threads = [
        issues.selectExpr(
            "repo_id",
            "'issue' AS thread_kind",
            "issue_number AS thread_number",
            "issue_id",
        ),
        pull_requests.selectExpr(
            "repo_id",
            "'pull_request' AS thread_kind",
            "pr_src_number AS thread_number",
            "pull_request_id",
        ),
    ]
    referenced = semi_join(union_all(threads), items, THREAD_KEY)
    return referenced.groupBy(*THREAD_KEY).agg(
        *[F.min(id_col).alias(id_col) for id_col in THREAD_ID_COLUMNS]
    )


def link_to_threads(store: Store, items: DataFrame) -> DataFrame:
    """Add ``THREAD_ID_COLUMNS`` to parsed items, flagging those with no matching stored thread as invalid."""
    linked = lookup(
        items,
        get_referenced_threads(
            store.read("issues"), store.read("pull_requests"), items
        ),
        THREAD_KEY,
    )
    return flag_invalid_rows(
        linked, unknown_thread="issue_id IS NULL AND pull_request_id IS NULL"
    )


def hub_issues(payloads: DataFrame) -> DataFrame:
    """The items of the hub's issue pages, in the columns of ``issues``."""
    return _parse_hub_issue_items(payloads).select(
        *LINEAGE_COLUMNS,
        "repo_id",
        expr("item.id AS issue_src_id"),
        expr("item.number AS issue_number"),
        contributor_key(HUB, "item.user.id").alias("reporter_id"),
        clean_fetched_text("item.title").alias("issue_title"),
        clean_fetched_text("item.body").alias("issue_body"),
        expr("item.state AS issue_state"),
        expr("item.comments AS comment_count"),
        *_parse_timestamp_fields("created_at", "updated_at", "closed_at"),
        expr("array_compact(item.labels.name) AS label_names"),
        array_compact(
            transform(
                "item.assignees.id", lambda user_id: contributor_key(HUB, user_id)
            )
        ).alias("assignee_ids"),
    )


def hub_pull_requests(payloads: DataFrame) -> DataFrame:
    """Parse GitHub pull request pages into the ``pull_requests`` schema."""
    return read_items_requiring_id(payloads, "pulls").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        expr("item.id AS pr_src_id"),
        expr("item.number AS pr_src_number"),
        contributor_key(HUB, "item.user.id").alias("cntrb_id"),
        strip_nul_chars("item.title").alias("pr_src_title"),
        expr("item.state AS pr_src_state"),
        expr("item.author_association AS pr_src_author_association"),
        *_parse_timestamp_fields(
            "created_at", "updated_at", "closed_at", "merged_at", prefix="pr_"
        ),
        expr("item.merge_commit_sha AS pr_merge_commit_sha"),
        expr("item.head AS pr_head"),
        expr("item.base AS pr_base"),
        expr("array_compact(item.labels.name) AS label_names"),
    )


def lab_issues(payloads: DataFrame) -> DataFrame:
    """Parse GitLab issue pages into the ``issues`` schema. State values are not normalized."""
    return read_items_requiring_id(payloads, "lab_issues").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        expr("item.id AS issue_src_id"),
        expr("item.iid AS issue_number"),
        contributor_key(LAB, "item.author.id").alias("reporter_id"),
        strip_nul_chars("item.title").alias("issue_title"),
        clean_fetched_text("item.description").alias("issue_body"),
        expr("item.state AS issue_state"),
        *_parse_timestamp_fields("created_at", "updated_at", "closed_at"),
    )


def lab_pull_requests(payloads: DataFrame) -> DataFrame:
    """Parse GitLab merge request pages into the ``pull_requests`` schema.

    Merged requests count as closed, so ``pr_closed_at`` falls back to the merge time.
    """
    return read_items_requiring_id(payloads, "lab_merge_requests").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        expr("item.id AS pr_src_id"),
        expr("item.iid AS pr_src_number"),
        contributor_key(LAB, "item.author.id").alias("cntrb_id"),
        strip_nul_chars("item.title").alias("pr_src_title"),
        expr("item.state AS pr_src_state"),
        *_parse_timestamp_fields("created_at", "updated_at", "merged_at", prefix="pr_"),
        utc_time(coalesce("item.closed_at", "item.merged_at")).alias("pr_closed_at"),
        expr("item.merge_commit_sha AS pr_merge_commit_sha"),
    )


def thread_children(payloads: DataFrame) -> DataFrame:
    """Explode the labels, assignees and review requests of GitHub threads into the child table schema."""

    def build_children_expr(
        field: str, kind: str, name_field: str, color_expr: str = "NULL"
    ) -> str:
        struct_fields = f"'{kind}' AS child_kind, x.id AS child_src_id, x.{name_field} AS name, {color_expr} AS color"
        return (
            f"coalesce(transform(item.{field}, x -> struct({struct_fields})), array())"
        )

    def select_valid_threads(
        items: DataFrame, kind: str, *array_exprs: str
    ) -> DataFrame:
        return items.filter("problem IS NULL").selectExpr(
            *LINEAGE_COLUMNS,
            "repo_id",
            f"'{kind}' AS thread_kind",
            "item.id AS thread_src_id",
            f"concat({', '.join(array_exprs)}) AS children",
        )

    common_exprs = [
        build_children_expr("labels", "label", "name", "x.color"),
        build_children_expr("assignees", "assignee", "login"),
    ]
    review_requests_expr = build_children_expr(
        "requested_reviewers", "reviewer", "login"
    )
    threads = select_valid_threads(
        _parse_hub_issue_items(payloads), "issue", *common_exprs
    ).unionByName(
        select_valid_threads(
            read_items_requiring_id(payloads, "pulls"),
            "pull_request",
            *common_exprs,
            review_requests_expr,
        )
    )
    children = deduplicate_within_page(threads, ["thread_src_id"]).selectExpr(
        "* EXCEPT (children)", "posexplode(children) AS (position, child)"
    )
    contributor_id = when(
        expr("child.child_kind <> 'label'"), contributor_key(HUB, "child.child_src_id")
    )
    flattened = children.select("*", "child.*", contributor_id.alias("cntrb_id")).drop(
        "child"
    )
    return flag_invalid_rows(flattened, missing_id="child_src_id IS NULL")


def _parse_hub_issue_items(payloads: DataFrame) -> DataFrame:
    """Parse GitHub issue pages, flagging pull requests as invalid.

    GitHub includes pull requests in its issue listings, but they are loaded from their own pages.
    """
    return flag_invalid_rows(
        read_items_requiring_id(payloads, "issues"),
        is_pull_request="item.pull_request.url IS NOT NULL",
    )


def _parse_timestamp_fields(*fields: str, prefix: str = "") -> list[Column]:
    return [utc_time(f"item.{field}").alias(prefix + field) for field in fields]

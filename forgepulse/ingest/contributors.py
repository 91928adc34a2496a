"""Loaders for contributor accounts and their platform-wide event feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.dates import utc_time
from forgepulse.functions.keys import contributor_key
from forgepulse.ingest.merging import (
    IS_NEW_EXPR,
    apply_upserts,
    deduplicate_within_page,
    load_valid_items,
    merge_items,
)
from forgepulse.operators.joins import lookup, union_all
from forgepulse.operators.ranking import with_global_row_number
from forgepulse.session import stage
from forgepulse.settings import HUB, LAB
from forgepulse.sources.pages import (
    HUB_USER_TYPE,
    LAB_USER_TYPE,
    LINEAGE_COLUMNS,
    accepted,
    good_pages,
    explode_page_items,
    parse_pages,
    read_items,
    flag_invalid_rows,
)
from forgepulse.sources.store import Source, Store, open_store

# Page kinds whose items contain embedded accounts.
HUB_PAGE_KINDS = ("issues", "pulls", "comments", "events", "reviews", "review_comments")
LAB_PAGE_KINDS = ("lab_issues", "lab_merge_requests", "lab_notes")

_HUB_PAGE_SCHEMA = f"""array<struct<user: {HUB_USER_TYPE}, actor: {HUB_USER_TYPE}, assignees: array<{HUB_USER_TYPE}>,
    requested_reviewers: array<{HUB_USER_TYPE}>>>"""
_LAB_PAGE_SCHEMA = f"array<struct<author: {LAB_USER_TYPE}>>"

# Maps each optional item field to a SQL expression that returns its accounts as an array.
_ACCOUNT_EXPRESSIONS = {
    "user": "array(item.user)",
    "actor": "array(item.actor)",
    "assignees": "coalesce(item.assignees, array())",
    "requested_reviewers": "coalesce(item.requested_reviewers, array())",
    "author": "array(struct(item.author.id, item.author.username AS login, string(NULL) AS type))",
}


def load_contributors(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the accounts embedded in both platforms' pages into ``contributors``, and return all contributors."""
    store = open_store(spark, source)
    payloads = store.read("payloads")
    hub_accounts = extract_embedded_accounts(
        HUB, parse_pages(payloads, HUB_PAGE_KINDS, _HUB_PAGE_SCHEMA)
    )
    lab_accounts = extract_embedded_accounts(
        LAB, parse_pages(payloads, LAB_PAGE_KINDS, _LAB_PAGE_SCHEMA)
    )
    return merge_contributors(store, hub_accounts.unionByName(lab_accounts)).selectExpr(
        "cntrb_id", "cntrb_login", "cntrb_type", "cntrb_canonical", IS_NEW_EXPR
    )


def load_contributor_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert known contributors' event feeds into ``contributor_activity`` to track activity in other repositories.

    Also writes ``feed_marks``, which lists the contributors in refresh order, each with the watermark
    at which the next fetch can stop.
    """
    store = open_store(spark, source)
    events = validate_feed_events(
        parse_feed_events(store.read("payloads")), store.read("contributors")
    )
    activity = merge_items(store, "contributor_activity", events)
    store.write(
        "feed_marks", feed_marks(store, activity).orderBy("last_fetched", "cntrb_id")
    )
    return activity.select(
        "event_id", "cntrb_id", "repo_git", "repo_name", "category", "created_at"
    )


def contributors_to_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Rank contributors with a login for the next feed fetch: never fetched first, then least recently fetched."""
    store = open_store(spark, source)
    contributors_with_login = stage(
        feed_marks(store, compute_current_activity(store)).filter(
            "cntrb_login IS NOT NULL"
        )
    )
    return with_global_row_number(
        contributors_with_login, ["last_fetched", "cntrb_id"], "position"
    )


def feed_marks(store: Store, activity: DataFrame) -> DataFrame:
    """Return each current account's feed watermarks: its last fetch time, including empty fetches, and latest event time."""
    fetches = good_pages(store.read("payloads"), "user_events").selectExpr(
        "subject AS cntrb_id", "fetched_at"
    )
    events = activity.selectExpr(
        "cntrb_id", "data_collection_date AS fetched_at", "created_at"
    )
    aggregations = F.max("fetched_at").alias("last_fetched"), F.max("created_at").alias(
        "newest_event"
    )
    watermarks = union_all([fetches, events]).groupBy("cntrb_id").agg(*aggregations)
    return (
        store.read("contributors")
        .select("cntrb_id", "cntrb_login")
        .join(watermarks, "cntrb_id", "left")
    )


def merge_contributors(store: Store, embedded_accounts: DataFrame) -> DataFrame:
    """Merge embedded accounts into ``contributors``. Conflicting values within a page resolve to the minimum."""

    def upsert_accounts(accounts: DataFrame) -> DataFrame:
        deduplicated = accounts.groupBy(
            "cntrb_id", "payload_id", "kind", "fetched_at"
        ).agg(
            F.min("cntrb_login").alias("cntrb_login"),
            F.min("cntrb_type").alias("cntrb_type"),
        )
        return store.write(
            "contributors",
            apply_upserts(store.read("contributors"), "contributors", deduplicated),
        )

    return load_valid_items(store, "contributors", embedded_accounts, upsert_accounts)


def extract_embedded_accounts(platform: int, *parsed_pages: DataFrame) -> DataFrame:
    """Return one item per account occurrence in a platform's parsed pages. Ids too large for a key are rejected."""

    def select_account_arrays(items: DataFrame) -> DataFrame:
        array_exprs = [
            expr
            for field, expr in _ACCOUNT_EXPRESSIONS.items()
            if field in items.schema["item"].dataType.names
        ]
        return items.selectExpr(
            *LINEAGE_COLUMNS,
            f"CAST(array({', '.join(array_exprs)}) AS array<array<{HUB_USER_TYPE}>>) AS lists",
        )

    accounts = (
        union_all(
            select_account_arrays(explode_page_items(pages)) for pages in parsed_pages
        )
        .selectExpr(*LINEAGE_COLUMNS, "inline(flatten(lists))")
        .filter("id IS NOT NULL")
        .select(
            *LINEAGE_COLUMNS,
            contributor_key(platform, "id").alias("cntrb_id"),
            F.expr("login AS cntrb_login"),
            F.expr("type AS cntrb_type"),
        )
    )
    return flag_invalid_rows(accounts, user_id_out_of_range="cntrb_id IS NULL")


def parse_feed_events(payloads: DataFrame) -> DataFrame:
    """Parse contributors' feed pages into items with the ``contributor_activity`` columns."""
    return read_items(payloads, "user_events").select(
        *LINEAGE_COLUMNS,
        F.expr("try_cast(item.id AS bigint) AS event_id"),
        F.expr("subject AS cntrb_id"),
        F.expr("item.repo.url AS repo_git"),
        F.expr("item.repo.name AS repo_name"),
        F.expr("item.type AS category"),
        utc_time("item.created_at").alias("created_at"),
    )


def validate_feed_events(events: DataFrame, contributors: DataFrame) -> DataFrame:
    """Flag feed events as invalid if the contributor is unknown or the id or repository URL is missing."""
    joined = lookup(
        events, contributors.selectExpr("cntrb_id", "true AS is_known"), "cntrb_id"
    )
    return flag_invalid_rows(
        joined,
        unknown_contributor="is_known IS NULL",
        missing_id="event_id IS NULL",
        missing_repo_url="coalesce(repo_git, '') = ''",
    ).drop("is_known")


def compute_current_activity(store: Store) -> DataFrame:
    """Return ``contributor_activity`` with the landed feeds merged in, without writing anything."""
    events = validate_feed_events(
        parse_feed_events(store.read("payloads")), store.read("contributors")
    )
    updates = deduplicate_within_page(accepted(events), ["event_id"])
    return apply_upserts(
        store.read("contributor_activity"), "contributor_activity", updates
    )

"""Loaders for thread comments and events from both platforms.

Pages reference a thread by its kind and number, so each loader merges the platform's threads first. An item
whose thread is still unknown is quarantined, and is picked up by a later run once the thread has landed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from forgepulse.functions.dates import utc_time
from forgepulse.functions.keys import contributor_key
from forgepulse.functions.strings import clean_fetched_text, strip_nul_chars
from forgepulse.functions.urls import trailing_number
from forgepulse.ingest.merging import IS_NEW_EXPR, merge_items, filter_upserted_rows
from forgepulse.ingest.threads import THREAD_ID_COLUMNS, link_to_threads, merge_threads
from forgepulse.session import run_concurrently
from forgepulse.settings import HUB, LAB
from forgepulse.sources.pages import (
    LINEAGE_COLUMNS,
    read_items_requiring_id,
    parsed_once,
)
from forgepulse.sources.store import Source, Store, open_store


def load_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Link hub comments to their threads, upsert them into ``messages`` and return the upserted rows."""
    store = open_store(spark, source)
    pages = _merge_threads_and_parse_pages(store, HUB, "comments")
    return filter_upserted_rows(merge_comments(store, hub_comments(pages))).selectExpr(
        "platform_msg_id",
        "repo_id",
        "msg_kind",
        "thread_number",
        "cntrb_id",
        "msg_text",
        "msg_timestamp",
        IS_NEW_EXPR,
    )


def load_events(spark: SparkSession, source: Source) -> DataFrame:
    """Link hub events to their threads, upsert them into ``thread_events`` and return the upserted rows."""
    store = open_store(spark, source)
    pages = _merge_threads_and_parse_pages(store, HUB, "events")
    return filter_upserted_rows(merge_events(store, hub_events(pages))).selectExpr(
        "repo_id",
        "event_src_id",
        "thread_kind",
        "thread_number",
        "action",
        "cntrb_id",
        "created_at",
        IS_NEW_EXPR,
    )


def load_lab_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert lab notes into ``messages`` and lab events into ``thread_events``, and return the upserted rows of both."""
    store = open_store(spark, source)
    messages, events = merge_activity(
        store,
        _merge_threads_and_parse_pages(store, LAB, "lab_notes", "lab_events"),
        LAB,
    )

    def to_output_schema(
        merged: DataFrame,
        kind: str,
        src_id_col: str,
        content_col: str,
        timestamp_col: str,
    ) -> DataFrame:
        return filter_upserted_rows(merged).selectExpr(
            f"'{kind}' AS item_kind",
            "repo_id",
            f"{src_id_col} AS src_id",
            "thread_kind",
            "thread_number",
            "cntrb_id",
            f"{content_col} AS content",
            f"{timestamp_col} AS created_at",
            IS_NEW_EXPR,
        )

    notes = to_output_schema(
        messages, "note", "platform_msg_id", "msg_text", "msg_timestamp"
    )
    return notes.unionByName(
        to_output_schema(events, "event", "event_src_id", "action", "created_at")
    )


def merge_activity(store: Store, payloads: DataFrame, platform: int) -> list[DataFrame]:
    """Merge a platform's comments and events, and return the two written tables."""
    parse_comments, parse_events = {
        HUB: (hub_comments, hub_events),
        LAB: (lab_comments, lab_events),
    }[platform]
    return run_concurrently(
        store.spark,
        lambda: merge_comments(store, parse_comments(payloads)),
        lambda: merge_events(store, parse_events(payloads)),
    )


def merge_comments(store: Store, comments: DataFrame) -> DataFrame:
    """Link comment items to the stored threads and merge them into ``messages``."""
    linked_comments = link_to_threads(store, comments).withColumn(
        "msg_kind", col("thread_kind")
    )
    return merge_items(store, "messages", linked_comments, whole=THREAD_ID_COLUMNS)


def merge_events(store: Store, events: DataFrame) -> DataFrame:
    """Link event items to the stored threads and merge them into ``thread_events``."""
    return merge_items(
        store, "thread_events", link_to_threads(store, events), whole=THREAD_ID_COLUMNS
    )


def hub_comments(payloads: DataFrame) -> DataFrame:
    """Parse hub comment pages into items. The thread kind and number are only available from the URLs."""
    return read_items_requiring_id(payloads, "comments").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        expr(
            "if(contains(item.html_url, '/pull/'), 'pull_request', 'issue') AS thread_kind"
        ),
        trailing_number("item.issue_url").alias("thread_number"),
        lit(HUB).alias("platform_id"),
        expr("item.id AS platform_msg_id"),
        contributor_key(HUB, "item.user.id").alias("cntrb_id"),
        clean_fetched_text("item.body").alias("msg_text"),
        utc_time("item.created_at").alias("msg_timestamp"),
    )


def hub_events(payloads: DataFrame) -> DataFrame:
    """Parse hub event pages into items."""
    return read_items_requiring_id(payloads, "events").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        expr(
            "if(item.issue.pull_request IS NULL, 'issue', 'pull_request') AS thread_kind"
        ),
        expr("item.issue.number AS thread_number"),
        expr("item.id AS event_src_id"),
        contributor_key(HUB, "item.actor.id").alias("cntrb_id"),
        expr("item.event AS action"),
        utc_time("item.created_at").alias("created_at"),
    )


def lab_comments(payloads: DataFrame) -> DataFrame:
    """Parse lab note pages into items."""
    return read_items_requiring_id(payloads, "lab_notes").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        _lab_thread_kind("item.noteable_type"),
        expr("item.noteable_iid AS thread_number"),
        lit(LAB).alias("platform_id"),
        expr("item.id AS platform_msg_id"),
        contributor_key(LAB, "item.author.id").alias("cntrb_id"),
        strip_nul_chars("item.body").alias("msg_text"),
        utc_time("item.created_at").alias("msg_timestamp"),
    )


def lab_events(payloads: DataFrame) -> DataFrame:
    """Parse lab event pages into items. These events have no actor field."""
    return read_items_requiring_id(payloads, "lab_events").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        _lab_thread_kind("item.target_type"),
        expr("item.target_iid AS thread_number"),
        expr("item.id AS event_src_id"),
        expr("item.action_name AS action"),
        utc_time("item.created_at").alias("created_at"),
    )


def _merge_threads_and_parse_pages(
    store: Store, platform: int, *kinds: str
) -> DataFrame:
    """Merge a platform's threads while concurrently parsing pages of the given kinds, and return the parsed pages."""
    payloads = store.read("payloads")
    tasks = partial(parsed_once, payloads, kinds), partial(
        merge_threads, store, payloads, platform
    )
    return run_concurrently(store.spark, *tasks)[0]


def _lab_thread_kind(field: str) -> Column:
    kind_expr = f"CASE {field} WHEN 'Issue' THEN 'issue' WHEN 'MergeRequest' THEN 'pull_request' END"
    return expr(f"{kind_expr} AS thread_kind")

"""Streaming jobs over raw pages of issues and their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from forgepulse.ingest.activity import hub_events
from forgepulse.ingest.merging import (
    apply_upserts,
    get_max_id,
    select_rejected_items,
    filter_upserted_rows,
)
from forgepulse.ingest.threads import (
    THREAD_KEY,
    hub_issues,
    hub_pull_requests,
    get_referenced_threads,
)
from forgepulse.operators.joins import semi_join, lookup, union_all
from forgepulse.operators.ranking import first_per_key
from forgepulse.operators.upsert import get_latest_values
from forgepulse.session import run_concurrently, stage
from forgepulse.sources.pages import (
    PAGE_ORDER,
    accepted,
    filter_pages_by_kind,
    parse_pages,
)
from forgepulse.sources.schemas import TABLES
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.streaming.batches import run_micro_batches, merge_batch_into_table

# Maximum number of days a thread may arrive after an event and still be matched to it.
MAX_WAIT_DAYS = 15

_IS_MATCHED = "outcome IN ('stored', 'landed', 'waited')"


def stream_issue_upsert(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert into ``issues`` from a stream of pages, and return all issues.

    Pages are applied in fetch order, not arrival order. Keyed state therefore tracks each column value
    of each received issue together with its source page.
    """
    store = open_store(spark, source)
    key_cols = TABLES["issues"].key
    max_issue_id = get_max_id(store.read("issues"), "issue_id")
    items = hub_issues(
        _deduplicate_page_items(store.stream("payloads", files_per_batch))
    )
    latest_issues = get_latest_values(
        accepted(items).drop("position"), key_cols, PAGE_ORDER
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        nonlocal max_issue_id
        store.append("rejected/issues", select_rejected_items(batch_df), label)
        updates_df = accepted(batch_df).drop("position")
        merged_df = apply_upserts(
            store.read_near("issues", updates_df),
            "issues",
            updates_df,
            ids_above=max_issue_id,
        )
        max_issue_id = max(
            max_issue_id,
            get_max_id(
                store.replace_keys(
                    "issues", stage(filter_upserted_rows(merged_df)), label
                ),
                "issue_id",
            ),
        )

    run_micro_batches(
        store,
        "issues",
        union_all([latest_issues, select_rejected_items(items)]),
        upsert_batch,
        mode="update",
    )
    return store.read("issues").select(
        *key_cols,
        "issue_number",
        "reporter_id",
        "issue_title",
        "issue_state",
        "created_at",
        "updated_at",
        "closed_at",
    )


def stream_events_to_threads(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Match streamed events to their threads, which may arrive later, and return each event's ``outcome``.

    ``event_matches`` is updated on every batch, as are its subsets ``matched_events`` and ``unmatched_events``.
    An event is rematched when its thread or an earlier delivery of the event arrives.
    """
    store = open_store(spark, source)

    def match_events(pages: DataFrame, label: str) -> None:
        events = accepted(hub_events(pages)).selectExpr(
            *THREAD_KEY,
            "event_src_id",
            "fetched_at AS seen_at",
            "payload_id",
            "position",
        )
        thread_arrivals = stage(_extract_thread_arrivals(pages))
        merge_batch_into_table(
            store, "thread_landings", thread_arrivals, _get_earliest_arrivals, label
        )
        affected_events = stage(
            _get_affected_events(store, stage(events), thread_arrivals)
        )
        updated_df = store.replace_keys(
            "event_matches", stage(_with_match_outcomes(store, affected_events)), label
        )
        matched_df = updated_df.filter(_IS_MATCHED)
        unmatched_df = updated_df.filter(f"NOT {_IS_MATCHED}")
        run_concurrently(
            spark,
            lambda: store.replace_keys(
                "matched_events", matched_df, label, removing=unmatched_df
            ),
            lambda: store.replace_keys(
                "unmatched_events", unmatched_df, label, removing=matched_df
            ),
        )

    pages = filter_pages_by_kind(
        store.stream("payloads", files_per_batch), "events", "issues", "pulls"
    )
    run_micro_batches(store, "event_matches", pages, match_events)
    return store.read("event_matches").drop("payload_id", "position")


def _deduplicate_page_items(payloads: DataFrame) -> DataFrame:
    """Parse issue pages, keeping each issue's first item per page. Uses array functions, as streams cannot rank rows."""
    issue_ids = expr(
        "transform(doc, item -> if(item.pull_request.url IS NULL, item.id, NULL))"
    )
    dedup_expr = (
        "transform(doc, (item, i) -> if(array_position(ids, ids[i]) <= i, NULL, item))"
    )
    pages = parse_pages(payloads, "issues").withColumn("ids", issue_ids)
    return pages.selectExpr(
        "* EXCEPT (doc, ids)", f"struct({dedup_expr} AS issues) AS docs"
    )


def _extract_thread_arrivals(pages: DataFrame) -> DataFrame:
    issues = accepted(hub_issues(pages)).selectExpr(
        "repo_id", "'issue'", "issue_number", "fetched_at"
    )
    pull_requests = accepted(hub_pull_requests(pages)).selectExpr(
        "repo_id", "'pull_request'", "pr_src_number", "fetched_at"
    )
    return (
        issues.union(pull_requests)
        .toDF(*THREAD_KEY, "landed_at")
        .filter("thread_number IS NOT NULL")
    )


def _get_earliest_arrivals(landings: DataFrame) -> DataFrame:
    return landings.groupBy(*THREAD_KEY).agg(F.min("landed_at").alias("landed_at"))


def _get_affected_events(
    store: Store, events: DataFrame, landings: DataFrame
) -> DataFrame:
    """Return the earliest delivery of each event that is in this batch, or whose thread is."""
    key_cols = TABLES["event_matches"].key
    existing_events = store.read_near(
        "event_matches", union_all([events, landings])
    ).select(*events.columns)
    deliveries = [
        events,
        semi_join(existing_events, events.select(*key_cols).distinct(), key_cols),
        semi_join(existing_events, landings.select(*THREAD_KEY).distinct(), THREAD_KEY),
    ]
    return first_per_key(
        union_all(deliveries), key_cols, ["seen_at", "payload_id", "position"]
    )


def _with_match_outcomes(store: Store, events: DataFrame) -> DataFrame:
    threads = get_referenced_threads(
        store.read("issues"), store.read("pull_requests"), events
    )
    joined_df = lookup(
        lookup(events, threads, THREAD_KEY),
        store.read_near("thread_landings", events),
        THREAD_KEY,
    )
    outcome = f"""CASE WHEN thread_number IS NULL THEN 'unmappable'
        WHEN coalesce(issue_id, pull_request_id) IS NOT NULL THEN 'stored'
        WHEN landed_at <= seen_at THEN 'landed'
        WHEN landed_at <= seen_at + INTERVAL {MAX_WAIT_DAYS} DAYS THEN 'waited'
        ELSE 'unmatched' END AS outcome"""
    matched_at = f"CASE WHEN outcome = 'waited' THEN landed_at WHEN {_IS_MATCHED} THEN seen_at END AS matched_at"
    return joined_df.selectExpr(*events.columns, outcome, matched_at)

"""Tests that streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forgepulse import Store
from forgepulse.cli import discover_jobs
from forgepulse.streaming.commits import stream_activity_sessions
from forgepulse.streaming.deduplication import stream_event_dedupe
from forgepulse.streaming.high_marks import stream_contributor_feed, stream_late_events
from forgepulse.streaming.threads import stream_events_to_threads, stream_issue_upsert
from tests.support import (
    FaultInjectingStore,
    assert_matches_sql,
    at,
    commit,
    append_source_rows,
    page,
    rows,
)

# Maps each job to its streaming source tables and the output table where a write failure is injected.
STREAMS = {
    "stream_issue_upsert": (["payloads"], "issues"),
    "stream_event_dedupe": (["payloads"], "distinct_events"),
    "stream_events_to_threads": (["payloads"], "event_matches"),
    "stream_contributor_feed": (["payloads"], "feed_days"),
    "stream_message_counts": (["messages"], "message_counts"),
    "stream_first_actions": (["messages", "thread_events"], "first_actions"),
    "stream_last_closer": (["thread_events"], "last_closers"),
    "stream_late_events": (["thread_events"], "event_arrivals"),
    "stream_activity_sessions": (["commits"], "activity_sessions"),
    "stream_affiliate_commits": (["commits"], "affiliation_totals"),
}

# Tables that a job writes but does not return. These must also be independent of arrival order.
ADDITIONAL_OUTPUT_TABLES = {
    "stream_issue_upsert": ["rejected/issues"],
    "stream_events_to_threads": ["matched_events", "unmatched_events"],
    "stream_contributor_feed": ["feed_activity"],
    "stream_late_events": ["arrived_events", "late_events"],
    "stream_affiliate_commits": ["affiliated_commits"],
}
STATIC_TABLES = ["issues", "pull_requests", "contributors", "email_rules"]


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_stream_matches_batch_with_failures_before_and_after_write(
    spark, small, tmp_path, together, name
):
    def check_stream(stream):
        job, (source_tables, failure_table) = discover_jobs()[stream], STREAMS[stream]
        source_dir = tmp_path / stream
        source_dir.mkdir()
        for table in STATIC_TABLES:
            append_source_rows(
                source_dir, table, pq.read_table(f"{small}/{table}.parquet")
            )

        def append_shuffled_chunk(chunk_index):
            for table in source_tables:
                full_table = pq.read_table(f"{small}/{table}.parquet")
                append_source_rows(
                    source_dir,
                    table,
                    full_table.take(
                        np.random.default_rng(8).permutation(len(full_table))[
                            chunk_index::3
                        ]
                    ),
                )

        store = Store(spark, str(source_dir), str(source_dir / "store"))
        append_shuffled_chunk(0)
        append_shuffled_chunk(1)
        for failing_store in (
            FaultInjectingStore(store, failure_table, after=1),
            FaultInjectingStore(store, failure_table, written=True),
        ):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(spark, failing_store, files_per_batch=1)
        append_shuffled_chunk(2)
        assert_matches_sql(job(spark, store, files_per_batch=1), stream, small)
        if stream in ADDITIONAL_OUTPUT_TABLES:
            job(spark, single_batch_store := Store(spark, small))
            assert all(
                rows(store.read(table)) == rows(single_batch_store.read(table))
                for table in ADDITIONAL_OUTPUT_TABLES[stream]
            )

    together(check_stream)


def test_deduplication_state_is_bounded_and_late_pages_are_backfilled(spark, store_of):
    def make_events_page(fetch_day, *event_days):
        """Build a page fetched on `fetch_day` with ten events for each of `event_days`."""
        event_ids = [10 * event_day + n for event_day in event_days for n in range(10)]
        return page(
            24 * fetch_day,
            "events",
            [{"id": n, "created_at": "2020-01-01T00:00:00Z"} for n in event_ids],
        )

    store = store_of()
    for day in range(2, 16, 2):
        append_source_rows(
            store.source.path, "payloads", [make_events_page(day, day - 2, day)]
        )
    stream_event_dedupe(spark, store, files_per_batch=1)
    state_sizes = [
        count for _, count in rows(store.read("dedupe_progress"), "batch", "state_rows")
    ]
    assert (
        store.read("distinct_events").count() == 80
        and len(state_sizes) >= 7
        and state_sizes[4:7] == [30] * 3
    )

    # Add a page behind the watermark with duplicate and new events, and a page repeating events evicted from state.
    append_source_rows(
        store.source.path,
        "payloads",
        [make_events_page(3, 2, 3), make_events_page(16, 0)],
    )
    actual = rows(stream_event_dedupe(spark, store), "event_src_id")
    assert actual == [(n,) for n in range(150) if n // 10 % 2 == 0 or n // 10 == 3]
    assert rows(store.read("dedupe_progress"), "sum(dropped_as_late)") == [(20,)]
    assert rows(store.read("dedupe_batches"), "sum(deliveries)", "sum(backfilled)") == [
        (170, 20)
    ]


def test_upserting_stale_page_fills_nulls_without_overwriting_values(spark, store_of):
    duplicate_issues = [{"id": 1, "title": "new"}, {"id": 1, "state": "repeated"}]
    store = store_of(
        payloads=[page(5, "issues", duplicate_issues), page(6, "issues", "[")]
    )
    stream_issue_upsert(spark, store)
    original_ids = rows(store.read("issues"), "issue_id")
    append_source_rows(
        store.source.path,
        "payloads",
        [page(1, "issues", [{"id": 1, "title": "old", "state": "open"}])],
    )
    assert rows(stream_issue_upsert(spark, store), "issue_title", "issue_state") == [
        ("new", "open")
    ]
    assert rows(store.read("issues"), "issue_id") == original_ids
    assert rows(store.read("rejected/issues"), "payload_id", "problem") == [
        (6, "invalid_json")
    ]


def test_unmatched_event_is_matched_when_thread_arrives_within_join_window(
    spark, store_of
):
    store = store_of(
        payloads=[
            page(0, "events", [{"id": n, "issue": {"number": n}} for n in (1, 2)])
        ]
    )
    stream_events_to_threads(spark, store)
    assert store.read("matched_events").isEmpty()
    append_source_rows(
        store.source.path,
        "payloads",
        [page(15 * 24 + n - 1, "issues", [{"id": n, "number": n}]) for n in (1, 2)],
    )
    stream_events_to_threads(spark, store)
    assert rows(store.read("matched_events"), "event_src_id", "matched_at") == [
        (1, at("2025-01-16"))
    ]
    assert rows(store.read("unmatched_events"), "event_src_id") == [(2,)]


def test_late_commit_merges_two_sessions(spark, store_of):
    def make_commit_at(cmt_id, time):
        return commit(cmt_id, cmt_author_timestamp=at(f"2024-03-10 {time}"))

    store = store_of(
        commits=[
            make_commit_at(1, "01:45"),
            make_commit_at(2, "02:45"),
            make_commit_at(3, "03:15:01"),
        ]
    )
    assert stream_activity_sessions(spark, store).count() == 3
    append_source_rows(store.source.path, "commits", [make_commit_at(4, "02:15")])
    sessions = rows(stream_activity_sessions(spark, store), "session_end", "file_rows")
    assert sessions == [(at("2024-03-10 02:45"), 3), (at("2024-03-10 03:15:01"), 1)]


def test_late_events_are_recorded_separately_and_backfilled(spark, store_of):
    def make_event(event_id, created_day, collected_day):
        timestamps = {
            "created_at": at(f"2024-01-{created_day}"),
            "data_collection_date": at(f"2024-01-{collected_day}"),
        }
        return {"event_id": event_id, "repo_id": 1, **timestamps}

    store = store_of(
        thread_events=[
            make_event(1, "17", "25"),
            make_event(2, "18", "25"),
            make_event(3, "10", "26"),
        ]
    )
    stream_late_events(spark, store)
    assert rows(store.read("late_events"), "event_id") == [(3,)]
    append_source_rows(store.source.path, "thread_events", [make_event(4, "20", "21")])
    stream_late_events(spark, store)
    assert rows(store.read("late_events"), "event_id") == [(1,), (3,)]
    assert rows(store.read("arrived_events"), "event_id") == [(1,), (2,), (3,), (4,)]
    append_source_rows(
        store.source.path,
        "thread_events",
        [{**make_event(5, "17", "01"), "data_collection_date": at("2024-03-01")}],
    )
    assert rows(stream_late_events(spark, store))[-1] == (
        1,
        at("2024-03-01"),
        at("2024-01-20"),
        0,
        1,
    )


def test_feed_deduplicates_and_skips_events_behind_high_water_mark(spark, store_of):
    def make_feed_page(fetch_hour, *event_days):
        events = [
            {"id": day, "repo": {"url": "u"}, "created_at": f"2024-12-{day}T00:00:00Z"}
            for day in event_days
        ]
        return page(fetch_hour, "user_events", events, subject="someone")

    store = store_of(
        payloads=[
            make_feed_page(1, "20"),
            make_feed_page(2, "10"),
            make_feed_page(30, "21", "20", "15"),
        ]
    )
    assert rows(stream_contributor_feed(spark, store)) == [
        ("someone", 4, 1, at("2024-12-21"))
    ]
    assert rows(store.read("feed_activity"), "event_id") == [(10,), (20,), (21,)]

    append_source_rows(store.source.path, "payloads", [make_feed_page(-1, "12")])
    assert rows(stream_contributor_feed(spark, store)) == [
        ("someone", 4, 2, at("2024-12-21"))
    ]
    assert rows(store.read("feed_activity"), "event_id") == [(12,), (20,), (21,)]
    assert not store.has_written("contributor_activity")

"""Tests that jobs avoid redundant scans of large tables without changing their results."""

import re

import pytest

from forgepulse.git.history import HistorySyncResult
from forgepulse.ingest.threads import load_issues
from forgepulse.plans.collection import git_collection_run
from forgepulse.plans.refresh import VIEWS, refresh_views
from forgepulse.scope import FULL_SCOPE
from forgepulse.session import shared, sharing
from forgepulse.settings import AS_OF
from forgepulse.views.commit_summaries import (
    rebuild_stale_group_summaries,
    rebuild_stale_repo_summaries,
    repo_commit_summaries,
)
from tests.support import (
    at,
    commit,
    make_contributor_key,
    append_source_rows,
    log_text,
    page,
    repo,
    rows,
)

SAMPLE_VIEWS = {
    name: VIEWS[name]
    for name in (
        "repo_directory",
        "contributor_actions",
        "first_contributions",
        "thread_assignments",
    )
}


def count_scans(plans, path_pattern):
    """Count the file scans in the query plans whose path matches a regex."""
    return sum(len(re.findall(rf"FileScan.*{path_pattern}", plan)) for plan in plans)


def test_git_run_stages_commits_once_for_repo_and_group_summaries(
    spark, store_of, written_plans
):
    store = store_of(
        repos=[repo(1), repo(2)], commits=[commit(1), commit(2, repo_id=2)]
    )
    git_collection_run(spark, store)
    assert (
        sum(
            bool(re.search(r"unhex.*AS cmt_commit_hash", plan))
            for plan in written_plans
        )
        == 1
    )
    assert rows(store.read("group_summaries/year"), "added", "files", "patches") == [
        (20, 1, 2)
    ]


@pytest.mark.parametrize("first_build", [True, False])
def test_group_summaries_match_for_staged_and_stored_commits(
    spark, store_of, first_build
):
    stale_flags = {"repo_recache": 1, "rg_recache": 1}
    duplicates = [
        repo(1, **stale_flags),
        repo(1, rg_recache=1),
        repo(1, group=2, **stale_flags),
    ]
    others = [
        repo(2, repo_recache=1),
        repo(3),
        repo(4, group=3, repo_recache=1),
        repo(5, group=None, **stale_flags),
    ]
    commits = [commit(n, repo_id=n) for n in range(1, 7)] + [
        commit(7, None),
        commit(8, repo_id=None),
    ]
    store, baseline = (
        store_of(
            repos=[*duplicates, *others, repo(None, **stale_flags)], commits=commits
        )
        for _ in range(2)
    )
    if not first_build:
        repo_commit_summaries(spark, store)
    summaries = rebuild_stale_group_summaries(
        spark, store, staged=rebuild_stale_repo_summaries(store)
    )
    assert rows(summaries) == rows(rebuild_stale_group_summaries(spark, baseline))
    yearly_summaries = summaries.filter("grain = 'year' AND email IS NOT NULL")
    assert rows(yearly_summaries, "repo_group_id", "added", "patches") == [
        (1, 40, 3),
        (2, 10, 1),
    ]


def test_sync_checks_only_replaced_commits_for_previously_synced_rows(
    spark, store_of, written_plans
):
    git_log = [
        {"repo_id": 1, "commit_hash": "h1"},
        {"repo_id": 1, "commit_hash": "h2", "log_text": log_text()},
    ]
    commits = [
        commit(1),
        commit(1),
        commit(2),
        commit(3),
        commit(4, cmt_commit_hash=None),
        commit(5, repo_id=None),
    ]
    store = store_of(repos=[repo(1)], commits=commits, git_log=git_log)
    sync = HistorySyncResult.plan(store, FULL_SCOPE, AS_OF)
    assert count_scans(written_plans, "/commits.parquet") <= 3
    synced_rows = rows(
        sync.applied_to(store.read("commits")), "cmt_commit_hash", "cmt_id <= 5"
    )
    assert synced_rows == [("h1", True), ("h1", True), ("h2", False), ("h5", True)]


def test_incremental_load_matches_batch_keys_in_single_scan(
    spark, store_of, written_plans
):
    keys = {1: 1, 2: 1, 3: None, 9: 9}
    existing = [
        {"issue_id": n, "repo_id": 1, "issue_src_id": key, "issue_title": "old"}
        for n, key in keys.items()
    ]
    store = store_of(issues=existing)
    store.write("issues", store.read("issues"))
    append_source_rows(
        store.source.path,
        "payloads",
        [page(1, "issues", [{"id": 1, "title": "new"}, {"id": 5}, {"title": "no id"}])],
    )
    load_issues(spark, store)
    # One scan finds the matching rows, and two copy the unchanged rows.
    assert count_scans(written_plans, "store[0-9]*/issues/") == 3
    actual = rows(
        store.read("issues"), "least(issue_id, 10)", "issue_src_id", "issue_title"
    )
    assert actual == [
        (1, 1, "new"),
        (2, 1, "new"),
        (3, None, "old"),
        (9, 9, "old"),
        (10, 5, None),
    ]


@pytest.fixture
def untidy(store_of):
    """Return a small store covering every activity type, with duplicate rows and null keys, contributors and dates."""
    event_fields = {"cntrb_id": make_contributor_key(1), "created_at": at("2024-03-01")}
    commits = [commit(n, cmt_commit_hash="h1") for n in (1, 1, 2)]
    commits += [
        commit(3, None),
        commit(4, day=None),
        commit(5, cmt_commit_hash=None),
        commit(6, repo_id=None),
    ]
    thread_keys = [{"issue_id": 1}, {"pull_request_id": 1}, {}]
    events = [
        {**event_fields, **key, "action": action}
        for key in thread_keys
        for action in ("closed", "merged", "assigned", None)
    ]
    message_fields = {
        "cntrb_id": make_contributor_key(1),
        "msg_timestamp": at("2024-03-02"),
        "issue_id": 1,
        "pull_request_id": 1,
        "cmt_id": 2,
    }
    return store_of(
        repos=[repo(1), repo(1), repo(2)],
        contributors=[
            {"cntrb_id": make_contributor_key(1), "cntrb_canonical": "ann@corp.test"}
        ],
        commits=commits,
        issues=[
            {"issue_id": n, "repo_id": 1, "reporter_id": make_contributor_key(1)}
            for n in (1, 1, None)
        ],
        pull_requests=[{"pull_request_id": n, "repo_id": 1} for n in (1, None)],
        thread_events=events,
        messages=[
            {**message_fields, "msg_kind": kind}
            for kind in ("issue", "pull_request", "commit", None)
        ],
    )


def test_views_refreshed_together_share_scans_and_match_standalone_results(
    spark, untidy, written_plans
):
    refresh_views(spark, untidy, SAMPLE_VIEWS)
    scan_counts = {
        table: count_scans(written_plans, f"/{table}.parquet")
        for table in ("messages", "thread_events")
    }
    assert scan_counts == {"messages": 3, "thread_events": 3}
    for name, view in SAMPLE_VIEWS.items():
        assert rows(untidy.read(f"views/{name}")) == rows(view(spark, untidy))
    actions = rows(untidy.read("views/first_contributions"), "action")
    assert actions == [
        ("commit",),
        ("commit_comment",),
        ("issue_closed",),
        ("issue_comment",),
        ("pull_request_comment",),
    ]
    assignments = rows(
        untidy.read("views/thread_assignments"), "thread_id", "assignment_action"
    )
    assert assignments == [(None, None)] * 2 + [(1, "assigned")] * 3


def test_shared_dataframe_failure_affects_only_dependent_views(spark, untidy):
    failing_messages = untidy.read("messages").filter(
        "raise_error(concat('broken ', msg_kind)) IS NULL"
    )
    refresh_views(spark, untidy.with_tables(messages=failing_messages), SAMPLE_VIEWS)
    failed_views = untidy.read("view_refresh_report").filter("error IS NOT NULL")
    assert rows(failed_views, "view") == [
        ("contributor_actions",),
        ("first_contributions",),
    ]


def test_dataframes_are_reused_only_if_equivalent_and_within_sharing_context(spark):
    with sharing():
        first_df, equivalent_df, different_df = (
            shared(spark.range(count)) for count in (2, 2, 3)
        )
    assert (
        first_df is equivalent_df
        and first_df.inputFiles()
        and different_df.count() == 3
    )
    assert not shared(spark.range(2)).inputFiles()

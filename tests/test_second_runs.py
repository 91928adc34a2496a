"""Tests for rerunning jobs against an existing store after the input has changed."""

from datetime import date

import pytest

from forgepulse import Scope, Store
from forgepulse.git.history import git_history_sync
from forgepulse.identity.affiliation import affiliate_commits, reapply_changed_aliases
from forgepulse.ingest.contributors import (
    contributors_to_refresh,
    load_contributor_activity,
)
from forgepulse.ingest.threads import load_issues
from forgepulse.plans import collection
from forgepulse.streaming.activity import stream_message_counts
from forgepulse.streaming.commits import stream_affiliate_commits
from forgepulse.views import commit_summaries
from tests.support import (
    Stopped,
    FaultInjectingStore,
    at,
    commit,
    make_contributor_key,
    append_source_rows,
    log_text,
    page,
    repo,
    rows,
)

PATCH = "diff --git a/f b/f\n--- a/f\n+++ b/f\n+one\n+two\n"
SUMMARY_TABLES = [
    f"{level}_summaries/{grain}"
    for level in ("repo", "group")
    for grain in ("week", "month", "year")
]


def pulled(commit_hash, repo_id, email):
    return {
        "commit_hash": commit_hash,
        "repo_id": repo_id,
        "log_text": log_text(PATCH, email=email),
    }


def collect_git_results(store):
    commits = rows(
        store.read("commits"),
        "repo_id",
        "cmt_commit_hash",
        "cntrb_id",
        "author_affiliation",
    )
    return [
        commits,
        *[
            rows(store.read(table))
            for table in (*SUMMARY_TABLES, "unknown_affiliations")
        ],
    ]


def test_git_rerun_after_removed_commit_new_alias_and_failure_matches_fresh_run(
    spark, store_of
):
    rule = {
        "rule_kind": "affiliation",
        "match_text": "corp.test",
        "affiliation": "Corp",
        "is_active": 1,
    }
    base_tables = {
        "repos": [repo(n, group=n) for n in (1, 2, 3)],
        "email_rules": [{**rule, "start_date": date(2000, 1, 1)}],
        "contributors": [
            {"cntrb_id": make_contributor_key(7), "cntrb_canonical": "bo@corp.test"}
        ],
    }
    history = [
        pulled("a", 1, "ann@home.test"),
        pulled("b", 2, "bo@home.test"),
        pulled("c", 3, "bo@old.test"),
    ]

    def make_search_page(hour, address):
        return page(
            hour,
            "user_search",
            {"items": [{"id": 7, "login": "bo", "score": 1}]},
            subject=address,
        )

    initial_store = store_of(
        **base_tables,
        git_log=[*history, pulled("z", 1, "zoe@x.test")],
        payloads=[make_search_page(1, "bo@old.test")],
    )
    fresh_store = store_of(
        **base_tables,
        git_log=history,
        payloads=[
            make_search_page(1, "bo@old.test"),
            make_search_page(2, "bo@home.test"),
        ],
    )
    for store in (initial_store, fresh_store):
        collection.git_collection_run(spark, store)
    assert fresh_store.superseded("commits") == []

    reused_store = Store(spark, fresh_store.source.path, initial_store.root.path)
    with pytest.raises(Stopped):
        collection.git_collection_run(
            spark, FaultInjectingStore(reused_store, "commits", written=True)
        )
    stale_repos = rows(reused_store.read("repos").filter("repo_recache = 1"), "repo_id")
    collection.git_collection_run(spark, reused_store)
    assert collect_git_results(reused_store) == collect_git_results(fresh_store)
    yearly_summaries = rows(
        reused_store.read("group_summaries/year"),
        "repo_group_id",
        "affiliation",
        "added",
    )
    assert yearly_summaries == [(1, "(Unknown)", 2), (2, "Corp", 2), (3, "Corp", 2)]
    assert stale_repos == [(1,), (2,)]


def find_matching_files(store, table, condition):
    return rows(store.read(table).filter(condition), "_metadata.file_path")


def find_partition_scans(repo_id, plans):
    """Return the query plan lines that scan the given repository's partition."""
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if f"/part={repo_id // 256}" in line
    ]


def test_scoped_git_run_rewrites_only_changed_commits(spark, store_of):
    processed_fields = {"author_affiliation": "(Unknown)"}
    store = store_of(
        repos=[repo(n) for n in (1, 1000, 2000)],
        commits=[
            commit(1, repo_id=1000, **processed_fields),
            commit(2, "bo@corp.test", repo_id=2000, **processed_fields),
        ],
        contributors=[
            {"cntrb_id": make_contributor_key(7), "cntrb_canonical": "bo@corp.test"}
        ],
        git_log=[pulled("a", 1, "ann@home.test")],
    )
    store.rewrite("commits", store.read("commits"), lambda df: df)
    original_files = find_matching_files(store, "commits", "repo_id = 1000")
    collection.git_collection_run(spark, store, Scope([1]))
    assert rows(store.read("commits"), "repo_id", "cntrb_id") == [
        (1, None),
        (1000, None),
        (2000, make_contributor_key(7)),
    ]
    assert find_matching_files(store, "commits", "repo_id = 1000") == original_files


def test_incremental_sync_prunes_partitions_and_preserves_rows_of_other_repos(
    spark, store_of, written_plans
):
    store = store_of(commits=[commit(1), commit(10**6, repo_id=1000)])
    store.rewrite("commits", store.read("commits"), lambda df: df)
    git_history_sync(spark, store)
    store.rewrite("commits_without_message", store.read("commits"), lambda df: df)
    entry_with_message = {**pulled("b", 1, "bo@home.test"), "commit_message": "Fix it"}
    append_source_rows(
        store.source.path,
        "git_log",
        [pulled("a", 1, "ann@home.test"), entry_with_message],
    )
    written_plans.clear()
    git_history_sync(spark, store)
    assert find_partition_scans(1, written_plans) and not find_partition_scans(
        1000, written_plans
    )
    assert rows(store.read("commits_without_message")) == [(1, "a"), (1000, "h1000000")]
    assert rows(store.read("commits"), "repo_id", "cmt_id > 1000000") == [
        (1, True),
        (1, True),
        (1000, False),
    ]


@pytest.mark.parametrize(
    "job, email",
    [(affiliate_commits, "bo@home.test"), (reapply_changed_aliases, "bo@corp.test")],
)
def test_affiliation_does_not_rewrite_files_of_processed_commits(
    spark, store_of, job, email
):
    def make_processed_commit(cmt_id, address, repo_id):
        return commit(
            cmt_id,
            address,
            repo_id=repo_id,
            author_email=address,
            author_affiliation="(Unknown)",
        )

    alias = {
        "alias_email": "bo@home.test",
        "canonical_email": "bo@corp.test",
        "cntrb_active": 1,
    }
    store = store_of(
        commits=[
            commit(1),
            make_processed_commit(2, "cy@home.test", 1000),
            make_processed_commit(3, "bo@home.test", 2000),
        ],
        contributors=[
            {
                "cntrb_id": make_contributor_key(7),
                "aliases": [{**alias, "cntrb_last_modified": at("2024-12-24")}],
            }
        ],
    )
    store.rewrite("commits", store.read("commits"), lambda df: df)
    original_files = find_matching_files(store, "commits", "repo_id = 1000")
    job(spark, store)
    author_emails = rows(store.read("commits"), "cmt_id", "author_email")
    assert author_emails == [(1, "ann@corp.test"), (2, "cy@home.test"), (3, email)]
    assert find_matching_files(store, "commits", "repo_id = 1000") == original_files


def test_rebuilding_large_stale_group_prunes_commit_partitions(
    spark, store_of, written_plans
):
    repos = [*[repo(n, rg_recache=1) for n in range(2000)], repo(5000, group=2)]
    store = store_of(
        repos=repos, commits=[commit(n, repo_id=n) for n in (1, 1999, 5000)]
    )
    store.rewrite("commits", store.read("commits"), lambda df: df)
    summaries = commit_summaries.rebuild_stale_group_summaries(spark, store)
    assert rows(summaries.filter("grain = 'year'"), "repo_group_id", "patches") == [
        (1, 2)
    ]
    assert find_partition_scans(1999, written_plans) and not find_partition_scans(
        5000, written_plans
    )


def test_incremental_load_does_not_rewrite_files_of_unchanged_issues(spark, store_of):
    store = store_of(issues=[{"issue_id": 10**6, "repo_id": 1, "issue_src_id": 1}])
    store.rewrite("issues", store.read("issues"), lambda df: df)
    original_files = find_matching_files(store, "issues", "issue_src_id = 1")
    append_source_rows(
        store.source.path, "payloads", [page(1, "issues", [{"id": 10**9, "number": 2}])]
    )
    assert rows(load_issues(spark, store), "issue_src_id", "is_new") == [
        (1, False),
        (10**9, True),
    ]
    assert rows(store.read("issues"), "issue_id > 1000000") == [(False,), (True,)]
    assert find_matching_files(store, "issues", "issue_src_id = 1") == original_files


def test_incremental_run_loads_review_of_late_arriving_pull_request(spark, store_of):
    reviews = [
        page(1, "reviews", [{"id": 5}], subject="2"),
        page(200, "reviews", [], subject="2"),
    ]
    store = store_of(repos=[repo(1)], payloads=reviews)
    collection.secondary_collection_run(spark, store, full=False)
    append_source_rows(
        store.source.path,
        "pull_requests",
        [{"pull_request_id": 1, "repo_id": 1, "pr_src_number": 2}],
    )
    report = collection.secondary_collection_run(spark, store, full=False)
    assert rows(report, "reviews", "last_collected") == [(1, reviews[1]["fetched_at"])]
    assert store.read("rejected/pull_request_reviews").isEmpty()


def test_retried_page_does_not_overwrite_newer_records(spark, store_of):
    def make_comment(number, body):
        return {
            "id": number,
            "issue_url": f"https://hub.example/o/r/issues/{number}",
            "body": body,
        }

    pages = [
        page(0, "issues", [{"id": 1, "number": 1}]),
        page(1, "comments", [make_comment(1, "first"), make_comment(2, "early")]),
        page(2, "comments", [make_comment(1, "edited")]),
        page(200, "comments", []),
    ]
    store = store_of(repos=[repo(1)], payloads=pages)
    collection.core_collection_run(spark, store, full=False)
    assert store.superseded("issues") == []
    append_source_rows(
        store.source.path, "payloads", [page(201, "issues", [{"id": 2, "number": 2}])]
    )
    collection.core_collection_run(spark, store, full=False)
    assert rows(store.read("messages"), "platform_msg_id", "msg_text") == [
        (1, "edited"),
        (2, "early"),
    ]


def test_new_contributor_is_due_immediately_and_empty_feed_counts_as_fetched(
    spark, store_of
):
    def make_contributor(user_id):
        return {
            "cntrb_id": make_contributor_key(user_id),
            "cntrb_login": f"user{user_id}",
        }

    store = store_of(
        contributors=[make_contributor(1)],
        payloads=[page(1, "user_events", [], subject=make_contributor_key(1))],
    )
    load_contributor_activity(spark, store)
    append_source_rows(store.source.path, "contributors", [make_contributor(2)])
    queue = rows(
        contributors_to_refresh(spark, store), "position", "cntrb_login", "last_fetched"
    )
    assert queue == [(1, "user2", None), (2, "user1", at("2025-01-01 01:00"))]


def test_stream_counts_message_once_when_stored_before_arriving_in_source(
    spark, store_of
):
    first, second = (
        {"msg_id": n, "repo_id": 1, "msg_timestamp": at("2024-05-06")} for n in (1, 2)
    )
    store = store_of(messages=[first])
    store.write("messages", store_of(messages=[first, second]).read("messages"))
    stream_message_counts(spark, store)
    append_source_rows(store.source.path, "messages", [second])
    assert rows(
        stream_message_counts(spark, store).filter("window_days = 1"), "messages"
    ) == [(2,)]


def test_stream_counts_all_rows_of_commit_split_across_batches(spark, store_of):
    store = store_of(commits=[commit(1, cmt_commit_hash="same")])
    stream_affiliate_commits(spark, store)
    append_source_rows(
        store.source.path,
        "commits",
        [commit(n, cmt_commit_hash="same") for n in (2, 3)],
    )
    assert rows(stream_affiliate_commits(spark, store), "file_rows", "added") == [
        (3, 30)
    ]

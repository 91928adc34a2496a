from collections import Counter

import pytest

from forgepulse import Store
from forgepulse.plain_sql import plain_sql
from forgepulse.plans.cycle import full_collection_cycle
from forgepulse.registry.collection import PHASES
from forgepulse.registry.organisations import organisation_overview
from tests.support import (
    Stopped,
    FaultInjectingStore,
    at,
    commit,
    connect_duckdb,
    log_text,
    page,
    repo,
    rows,
)

PATCH = "diff --git a/f b/f\n--- a/f\n+++ b/f\n+one\n"


@pytest.fixture
def landed(store_of):
    """Three repositories with the same raw input. The first is due and has moved (301); the second returns 404."""
    bodies = {
        "issues": [{"id": 1, "number": 1}],
        "pulls": [{"id": 2, "number": 2}],
        "events": [{"id": 3, "event": "closed", "issue": {"number": 1}}],
        "pull_files": [{"path": "f"}],
        "repo_info": {"stargazers": {"totalCount": 7}},
    }
    pages = [
        page(10 * n + i, kind, body, repo_id=n, subject="2")
        for n in (1, 2, 3)
        for i, (kind, body) in enumerate(
            [*bodies.items(), ("releases", [{"id": f"release {n}"}])]
        )
    ]
    pages += [page(1, "repo_check", {"full_name": "New/home"}, status=301)]
    pages += [page(2, "repo_check", {}, repo_id=2, status=404)]
    due_statuses = {"core_status": "Pending", "git_status": "Update"}
    return store_of(
        repos=[repo(1, **due_statuses), repo(2, **due_statuses), repo(3), repo(4)],
        payloads=pages,
        commits=[commit(9)],
        git_log=[
            {"commit_hash": "new", "repo_id": n, "log_text": log_text(PATCH)}
            for n in (1, 2, 3)
        ],
        repo_info=[
            {
                "repo_info_id": 1,
                "repo_id": 3,
                "stars_count": 9,
                "data_collection_date": at("2025-06-01"),
            }
        ],
    )


def test_interrupted_cycle_resumes_and_missing_repo_stays_ignored(spark, landed):
    with pytest.raises(Stopped):
        full_collection_cycle(
            spark, FaultInjectingStore(landed, "commits", written=True)
        )
    assert rows(full_collection_cycle(spark, landed)) == [
        (1, "hub.example/New/home", 1, 1, 1, 1, 0, 1, 7, "Success", "Success"),
        (2, "hub.example/owner/repo2", 1, 1, 1, 1, 0, 1, 7, "Ignore", "Ignore"),
        (3, "hub.example/owner/repo3", 1, 1, 1, 1, 0, 1, 9, "Success", "Success"),
        (4, "hub.example/owner/repo4", None, None, None, 0, 0, 0, None, None, None),
    ]
    assert rows(
        landed.read("repos").filter("repo_id = 2"), *[phase.status for phase in PHASES]
    ) == [("Ignore",) * 4]
    assert rows(landed.read("commits"), "cmt_commit_hash") == [("new",)] * 3
    assert rows(landed.read("former_repo_urls"), "url") == [
        ("https://hub.example/owner/repo1",)
    ]
    assert (
        landed.read("repos")
        .filter("core_weight IS NOT NULL AND git_weight IS NOT NULL")
        .count()
        == 3
    )
    assert rows(
        organisation_overview(spark, landed, url="http://hub.example/NEW/")
    ) == [("new", 1, 1, 1, 1, 1)]
    assert organisation_overview(
        spark, landed, url="https://hub.example/New/home"
    ).isEmpty()


def test_collects_only_due_repos_in_enabled_phases(spark, landed):
    report_df = full_collection_cycle(
        spark, landed, due_only=True, moves=False, git=False
    )
    assert rows(
        report_df.filter("events > 0"), "url", "secondary_status", "git_status"
    ) == [
        ("hub.example/owner/repo1", None, "Update"),
        ("hub.example/owner/repo2", None, "Update"),
    ]
    assert not landed.has_written("commits") and not landed.has_written(
        "former_repo_urls"
    )


def test_phases_preserve_rows_loaded_by_other_phases(spark, tiny):
    store = Store(spark, tiny)
    report = {row.repo_id: row for row in full_collection_cycle(spark, store).collect()}
    added_review_counts = Counter(
        rows(store.read("messages").filter("msg_kind = 'review'"), "repo_id")
    )
    added_review_counts.subtract(
        rows(
            Store(spark, tiny).read("messages").filter("msg_kind = 'review'"), "repo_id"
        )
    )
    for name in ("core_collection_run", "lab_collection_run"):
        for repo_id, issues, pull_requests, events, messages, *_ in (
            connect_duckdb(tiny).sql(plain_sql(name)).fetchall()
        ):
            expected = (
                issues or None,
                pull_requests or None,
                events,
                messages + added_review_counts[repo_id,],
            )
            assert report.pop(repo_id)[3:7] == expected
    assert (
        not report
        and store.read("view_refresh_report").filter("error IS NOT NULL").isEmpty()
    )

"""Edge-case tests for metrics and ingestion, with hand-calculated expected results."""

from datetime import date

import pytest

from forgepulse import Scope
from forgepulse.ingest.pull_request_details import load_pull_request_files
from forgepulse.ingest.repo_facts import load_repo_info
from forgepulse.ingest.threads import load_thread_children
from forgepulse.metrics import (
    commits,
    contributors,
    issues,
    pull_requests,
    repositories,
)
from forgepulse.registry.collection import collection_completeness
from forgepulse.text.sentiment import sentiment_trend
from forgepulse.views import threads
from tests.support import at, commit, make_contributor_key, page, repo, rows


def times(**timestamps):
    return {name: timestamp and at(timestamp) for name, timestamp in timestamps.items()}


def issue(
    issue_id, created="2024-01-01", closed=None, updated=None, state="open", **overrides
):
    timestamps = times(created_at=created, closed_at=closed, updated_at=updated)
    return {
        "issue_id": issue_id,
        "repo_id": 1,
        "issue_state": state,
        **timestamps,
        **overrides,
    }


def pull(
    number, created="2024-01-01", closed=None, merged=None, state="closed", **overrides
):
    timestamps = times(pr_created_at=created, pr_closed_at=closed, pr_merged_at=merged)
    return {
        "pull_request_id": number,
        "pr_src_number": number,
        "repo_id": 1,
        "pr_src_state": state,
        **timestamps,
        **overrides,
    }


def event(action, timestamp="2024-01-02", **overrides):
    return {"repo_id": 1, "action": action, "created_at": at(timestamp), **overrides}


def message(kind, timestamp, **overrides):
    return {"repo_id": 1, "msg_kind": kind, "msg_timestamp": at(timestamp), **overrides}


def make_snapshot(info_id, day="2024-06-01", **overrides):
    return {
        "repo_info_id": info_id,
        "repo_id": 1,
        **times(data_collection_date=day, last_updated=day),
        **overrides,
    }


def test_issue_durations_truncate_toward_zero_and_stale_issues_are_abandoned(
    spark, store_of
):
    issue_rows = [
        issue(1, "2024-01-03", closed="2024-01-01 12:00", state="closed"),
        issue(2, "2024-12-30 00:00:01", updated="2024-12-31 23:59:59"),
        issue(3, "2024-12-30", updated="2025-01-01"),
        issue(4, updated="2020-01-01", state="opened"),
        issue(5, pull_request=9),
    ]
    comments = [
        message("issue", "2024-01-01 12:00", issue_id=1),
        message("issue", "2025-01-03 23:00", issue_id=3),
    ]
    store = store_of(
        issues=issue_rows,
        thread_events=[event("labeled", issue_id=2, repo_id=7)],
        messages=comments,
    )
    lifetimes_df = issues.issue_lifetimes(spark, store, Scope([1]))
    assert rows(
        lifetimes_df,
        *"issue_id duration_seconds days_to_close open_days abandoned event_count".split(),
    ) == [
        (1, -129_600, -1, None, False, 0),
        (2, None, None, 1, True, 1),
        (3, None, None, 2, False, 0),
        (4, None, None, None, False, 0),
    ]
    assert rows(issues.issue_health(spark, store, Scope([1]))) == [
        (1, 4, 2, 0.25, -129_600, 1.5)
    ]


def test_comment_stddev_excludes_days_without_comments(spark, store_of):
    days = ["2024-01-01", *["2024-01-07 23:59"] * 3, "2024-01-08"]
    store = store_of(
        issues=[issue(1)], messages=[message("issue", day, issue_id=1) for day in days]
    )
    assert rows(issues.issue_comment_stats(spark, store)) == [
        (1, date(2024, 1, 1), 4, 4 / 7, 2, pytest.approx(2**0.5)),
        (1, date(2024, 1, 8), 1, 1 / 7, 1, None),
    ]


def test_pull_request_counts_rates_and_effort(spark, store_of):
    pr_rows = [
        pull(
            1,
            "2024-01-02",
            "2024-01-01",
            "2024-01-01",
            commit_shas=["a", "a", "m", None],
            pr_merge_commit_sha="m",
        ),
        pull(2, "2023-12-31", "2024-01-05", repo_id=2),
        pull(3, closed="2024-01-05", state="open", repo_id=2),
    ]
    events = [
        event(action, pull_request_id=1)
        for action in ("merged", "merged", "ready_for_review", "closed")
    ]
    events += [
        event("merged", "2024-01-08", pull_request_id=1),
        event("closed", pull_request_id=2),
    ]
    comments = [
        message("pull_request", day, pull_request_id=1)
        for day in ("2024-01-02", "2024-01-02", "2024-01-03")
    ]
    store = store_of(
        repos=[repo(1, group=4)],
        pull_requests=pr_rows,
        thread_events=events,
        messages=comments,
    )
    assert [
        row[2:]
        for row in rows(
            pull_requests.pull_request_activity_series(spark, store, periods=["year"])
        )
    ] == [
        (date(2024, 1, 1), 1, 1, 0, 0),
        (date(2023, 1, 1), 1, 0, 0, 0),
        (date(2024, 1, 1), 1, 0, 2, 1),
    ]
    assert rows(pull_requests.pull_request_acceptance_rate(spark, store)) == [
        (4, date(2024, 1, 1), 2, 1, 2)
    ]
    assert rows(pull_requests.pull_request_review_summary(spark, store)) == [
        (1, 4, 1, -1),
        (2, None, 0, -1),
    ]
    effort = rows(
        pull_requests.pull_request_monthly_effort(spark, store), "measure", "average"
    )
    assert len(effort) == 14
    assert {name: mean for name, mean in effort if mean} == {
        "commits": 1,
        "comments": 2,
        "merged": 3,
        "closed": 1,
    }


def test_thread_without_assignments_or_responses_keeps_one_row(spark, store_of):
    events = [
        event("assigned", issue_id=1, event_id=1),
        event("unassigned", issue_id=1, event_id=2, cntrb_id="a"),
    ]
    comments = [
        message(kind, "2024-01-02", pull_request_id=1)
        for kind in ("pull_request", "review", "commit")
    ]
    store = store_of(
        issues=[issue(1)],
        pull_requests=[pull(1), pull(2)],
        thread_events=events,
        messages=comments,
    )
    assert rows(
        threads.thread_assignments(spark, store),
        "thread_kind",
        "thread_id",
        "event_id",
        "assignee",
    ) == [
        ("issue", 1, 1, None),
        ("issue", 1, 2, "a"),
        ("pull_request", 1, None, None),
        ("pull_request", 2, None, None),
    ]
    responses = rows(
        threads.pull_request_responses(spark, store), "pull_request_id", "msg_timestamp"
    )
    assert responses == [(1, at("2024-01-02")), (2, None)]


def test_contributor_with_fourth_action_at_exactly_365_days_is_returning(
    spark, store_of
):
    fourth_at = {"a": "2024-03-30", "b": "2024-03-30 00:00:01"}
    actions = [
        (user, day)
        for user in fourth_at
        for day in ("2023-03-31", "2023-04-01", "2023-04-02", fourth_at[user])
    ]
    store = store_of(
        repos=[repo(1)],
        issues=[
            issue(i, day, reporter_id=user) for i, (user, day) in enumerate(actions)
        ],
    )
    assert rows(contributors.returning_contributors(spark, store)) == [
        (1, date(2023, 1, 1), "issue_opened", 2, 1, 1)
    ]


def test_contributor_totals_count_commit_file_rows_and_exclude_orphaned_comments(
    spark, store_of
):
    comments = [
        message("issue", "2024-01-02", issue_id=issue_id, cntrb_id="a")
        for issue_id in (1, 2)
    ]
    comments += [
        message("commit", "2024-01-02", cmt_id=commit_id, cntrb_id="a")
        for commit_id in (1, 99)
    ]
    store = store_of(
        repos=[repo(1)],
        contributors=[{"cntrb_id": "a", "cntrb_canonical": "ann@corp.test"}],
        commits=[commit(1), commit(2, cmt_commit_hash="h1")],
        issues=[issue(1, reporter_id="a"), issue(2)],
        messages=comments,
    )
    assert rows(contributors.contributor_totals(spark, store)) == [
        (1, "a", 2, 1, 1, 1, 5)
    ]


def test_project_kind_classification_at_thresholds(spark, store_of):
    cases = [
        (5, 99, "toy"),
        (5, 100, "contribMid"),
        (5, 101, "stadium"),
        (6, 101, "contribMid"),
        (0, 5, "unknown"),
    ]
    cases += [
        (76, 151, "club"),
        (76, 1000, "contribMid"),
        (76, 1001, "federation"),
        (1, None, "unknown"),
    ]
    reporters = [
        (i, user_id)
        for i, (user_count, _, _) in enumerate(cases)
        for user_id in range(user_count)
    ]
    store = store_of(
        repos=[repo(i) for i in range(len(cases))],
        issues=[
            issue(100 * i + user_id, repo_id=i, reporter_id=str(user_id))
            for i, user_id in reporters
        ],
        repo_info=[
            make_snapshot(i, repo_id=i, stars_count=stars)
            for i, (_, stars, _) in enumerate(cases)
        ],
    )
    assert [row[1:] for row in rows(contributors.project_kind(spark, store))] == cases


def test_null_and_negative_counters(spark, store_of):
    snapshots = [
        make_snapshot(9, "2023-12-31", stars_count=1, fork_count=1),
        make_snapshot(2, "2024-01-01", stars_count=10, watchers_count=4),
        make_snapshot(
            1,
            stars_count=7,
            fork_count=5,
            watchers_count=4,
            issues_count=-1,
            commit_count=1,
        ),
    ]
    commit_rows = [
        commit(1),
        commit(2, cmt_commit_hash="h1"),
        commit(3, day="2023-12-31"),
    ]
    store = store_of(repos=[repo(1), repo(2)], repo_info=snapshots, commits=commit_rows)
    assert rows(repositories.repo_year_summary(spark, store)) == [
        (1, 0, -3, None, 0, 2, 1),
        (2, *[None] * 3, 0, 0, 0),
    ]
    assert rows(
        collection_completeness(spark, store),
        "entity",
        "declared",
        "collected",
        "missing",
        "ratio",
    ) == [
        ("commits", 1, 2, -1, 1.5),
        ("issues", -1, 0, None, None),
        ("pull_requests", None, 0, None, None),
    ]


def test_weeks_at_year_boundary_are_grouped_by_calendar_year(spark, store_of):
    days = [
        "2022-12-25",
        "2022-12-26",
        "2023-01-01",
        "2024-01-02",
        "2024-12-31",
        "2025-01-06",
    ]
    store = store_of(
        repos=[repo(1)], commits=[commit(i, day=day) for i, day in enumerate(days)]
    )
    totals_df = commits.annual_commit_totals(
        spark, store, Scope(begin="2023", end="2024-12-31"), "week"
    )
    assert rows(totals_df, "year", "commits") == [(2022, 1), (2023, 1), (2024, 2)]
    grid = rows(
        commits.calendar_year_commit_grid(spark, store),
        "grain",
        "period",
        "net",
        "average_weekly_commits",
    )
    assert [row[3] for row in grid] == [2 / 52] * 65
    assert [row[:3] for row in grid if row[2]] == [
        ("month", 1, 6),
        ("month", 12, 6),
        ("week", 1, 12),
    ]


def test_contributor_active_before_date_range_is_not_counted_as_new(spark, store_of):
    actions = [("old", "2022-05-01"), ("old", "2024-05-01"), ("new", "2024-05-01")]
    store = store_of(
        repos=[repo(1)],
        issues=[
            issue(i, day, reporter_id=user) for i, (user, day) in enumerate(actions)
        ],
        commits=[commit(i, user, day) for i, (user, day) in enumerate(actions)],
    )
    scope = Scope(begin="2024")
    activity_df = issues.issue_activity_series(spark, store, scope, ["year"])
    assert rows(activity_df, "opened", "first_time_openers") == [(2, 1)]
    assert rows(
        commits.code_change_series(spark, store, scope, ["year"]),
        "committers",
        "new_authors",
    ) == [(2, 1)]
    assert rows(contributors.new_contributor_series(spark, store, scope)) == [
        (1, date(2024, 5, 1), 1)
    ]


def test_sentiment_index_skips_empty_periods(spark, store_of):
    labels = {
        "2024-01-01 23:00": 1,
        "2024-01-15 23:59": 0,
        "2024-01-16": 1,
        "2024-03-01": -1,
    }
    store = store_of(
        messages=[
            message("issue", ts, sentiment_label=label) for ts, label in labels.items()
        ]
    )
    trend_df = sentiment_trend(spark, store)
    assert rows(
        trend_df, "period_start", "positive_ratio", "positive_index", "negative_index"
    ) == [
        (date(2024, 1, 1), 0.5, None, None),
        (date(2024, 1, 16), 1, 200, None),
        (date(2024, 3, 1), 0, 0, None),
    ]


def test_thread_children_accumulate_and_keep_latest_non_null_values(spark, store_of):
    first = {
        "labels": [{"id": 1, "name": "bug", "color": "red"}, {"id": 1, "name": "twin"}],
        "assignees": [{"id": 1}],
    }
    second = {"labels": [{"id": 1, "name": "defect"}, {"name": "no id"}]}
    store = store_of(
        payloads=[
            page(1, "pulls", [{"id": 5, **first}]),
            page(2, "pulls", [{"id": 5, **second}]),
        ]
    )
    assert rows(
        load_thread_children(spark, store), "child_kind", "name", "color", "cntrb_id"
    ) == [
        ("assignee", None, None, make_contributor_key(1)),
        ("label", "defect", "red", None),
    ]


def test_diff_line_counts_are_parsed_from_first_hunk(spark, store_of):
    changes = [
        {"old_path": "a", "diff": "@@ -1,2 +3,4 @@\n@@ -9,9 +9,9 @@"},
        {"old_path": "b", "diff": "@@ -1 +1 @@"},
    ]
    pages = [
        page(number, "lab_changes", [*changes, {"diff": ""}], subject=str(number))
        for number in (1, 2)
    ]
    store = store_of(pull_requests=[pull(1)], payloads=pages)
    assert rows(load_pull_request_files(spark, store)) == [
        (1, 1, "a", 4, 2),
        (1, 1, "b", 0, 0),
    ]


def test_repo_info_rejects_error_payload_with_status_200(spark, store_of):
    store = store_of(
        payloads=[
            page(1, "repo_info", {"parent": {}}),
            page(2, "repo_info", {"message": "try later"}),
        ]
    )
    assert rows(load_repo_info(spark, store), "payload_id", "is_latest") == [(1, True)]
    assert rows(store.read("rejected/repo_info"), "payload_id", "problem") == [
        (2, "no_known_field")
    ]

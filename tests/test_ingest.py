import json

from forgepulse.ingest import (
    activity,
    contributors,
    pull_request_details,
    repo_facts,
    threads,
)
from forgepulse.views.actions import contributor_actions
from forgepulse.views.threads import pull_request_response_times
from tests.support import (
    at,
    commit,
    make_contributor_key,
    append_source_rows,
    page,
    repo,
    rows,
)

ISSUE = {
    "issue_id": 40,
    "repo_id": 1,
    "issue_src_id": 100,
    "issue_number": 1,
    "issue_title": "stored",
}
PULL_REQUEST = {
    "pull_request_id": 50,
    "repo_id": 1,
    "pr_src_id": 200,
    "pr_src_number": 2,
    "pr_created_at": at("2024-01-01"),
}


def comment(comment_id, thread_number, path="issues", body="text"):
    url = f"https://hub.example/owner/repo1/{path}/{thread_number}"
    return {
        "id": comment_id,
        "html_url": url,
        "issue_url": url,
        "body": body,
        "user": {"id": 9},
    }


def test_pages_are_upserted_in_fetch_order_without_nulling_values(spark, store_of):
    pages = [
        page(
            3,
            "issues",
            [
                {"id": 100, "state": "open", "closed_at": None, "title": ""},
                {"id": 100, "title": "2nd"},
            ],
        ),
        page(
            2,
            "issues",
            [
                {
                    "id": 100,
                    "state": "closed",
                    "closed_at": "2024-05-01T02:00:00+02:00",
                    "body": "a\0b",
                }
            ],
        ),
        page(
            1,
            "issues",
            [
                {"id": 101, "number": 3},
                {"title": "no id"},
                {"id": 102, "pull_request": {"url": "u"}},
            ],
        ),
    ]
    store = store_of(issues=[ISSUE], payloads=pages)
    loaded_df = threads.load_issues(spark, store)
    assert rows(
        loaded_df,
        "issue_src_id",
        "issue_title",
        "issue_body",
        "issue_state",
        "closed_at",
        "is_new",
    ) == [
        (100, "stored", "ab", "open", at("2024-05-01"), False),
        (101, None, None, None, None, True),
    ]
    assert rows(
        store.read("issues"),
        "issue_src_id",
        "least(issue_id, 41)",
        "data_source",
        "data_collection_date",
    ) == [
        (100, 40, "issues", at("2025-01-01 03:00")),
        (101, 41, "issues", at("2025-01-01 01:00")),
    ]
    assert rows(store.read("rejected/issues"), "position", "problem") == [
        (1, "missing_id"),
        (2, "is_pull_request"),
    ]


def test_head_and_base_structs_merge_field_by_field(spark, store_of):
    existing_pr = {
        **PULL_REQUEST,
        "pr_head": {"label": "h", "sha": "old"},
        "pr_base": {"label": "main", "sha": "old"},
    }
    store = store_of(
        pull_requests=[existing_pr],
        payloads=[page(1, "pulls", [{"id": 200, "base": {"sha": "new"}}])],
    )
    loaded_df = threads.load_pull_requests(spark, store)
    assert rows(loaded_df, "head_sha", "base_sha", "base_label") == [
        ("old", "new", "main")
    ]


def test_comment_is_quarantined_until_its_thread_is_loaded(spark, store_of):
    comments_page = page(
        1, "comments", [comment(7, 1), comment(8, 2, "pull"), comment(9, 5)]
    )
    store = store_of(
        issues=[ISSUE], pull_requests=[PULL_REQUEST], payloads=[comments_page]
    )
    activity.load_messages(spark, store)
    key_columns = ("platform_msg_id", "issue_id", "pull_request_id")
    assert rows(store.read("messages"), *key_columns) == [(7, 40, None), (8, None, 50)]
    assert rows(store.read("rejected/messages"), "position", "problem") == [
        (2, "unknown_thread")
    ]

    append_source_rows(
        store.source.path, "payloads", [page(2, "issues", [{"id": 105, "number": 5}])]
    )
    assert rows(
        activity.load_messages(spark, store).filter("is_new"), "platform_msg_id"
    ) == [(9,)]
    [(new_issue_id,)] = rows(
        store.read("issues").filter("issue_number = 5"), "issue_id"
    )
    assert rows(store.read("messages"), *key_columns)[2] == (9, new_issue_id, None)
    assert store.read("rejected/messages").isEmpty()


def test_deduplication_ignores_rejected_item_with_same_id(spark, store_of):
    events = [
        {"id": 1, "event": "lost", "issue": {"number": 77}},
        {"id": 1, "event": "closed", "issue": {"number": 1}},
    ]
    store = store_of(issues=[ISSUE], payloads=[page(1, "events", events)])
    assert rows(activity.load_events(spark, store), "action") == [("closed",)]


def test_lab_issue_and_merge_request_with_same_number_are_distinct(spark, store_of):
    pages = [
        page(1, "lab_issues", [{"id": 1, "iid": 4, "state": "opened"}]),
        page(
            2,
            "lab_merge_requests",
            [{"id": 1, "iid": 4, "merged_at": "2024-02-02T00:00:00Z"}],
        ),
        page(
            3,
            "lab_notes",
            [
                {
                    "id": 5,
                    "noteable_type": "MergeRequest",
                    "noteable_iid": 4,
                    "author": {"id": 9},
                }
            ],
        ),
        page(4, "lab_events", [{"id": 5, "target_type": "Milestone", "target_iid": 4}]),
    ]
    store = store_of(payloads=pages)
    loaded_df = activity.load_lab_activity(spark, store)
    assert rows(loaded_df, "item_kind", "thread_kind", "cntrb_id") == [
        ("note", "pull_request", make_contributor_key(9, 2))
    ]
    assert rows(store.read("pull_requests"), "pr_closed_at") == [(at("2024-02-02"),)]


def test_load_contributors_preserves_aliases_and_rejects_out_of_range_ids(
    spark, store_of
):
    existing_account = {
        "cntrb_id": make_contributor_key(9),
        "cntrb_login": "old",
        "cntrb_type": "User",
        "aliases": [{"alias_email": "a@b"}],
    }
    issues = [
        {
            "user": {"id": 9, "login": "zed"},
            "assignees": [{"id": 9, "login": "ann"}, None, {"id": 2**32}],
        }
    ]
    store = store_of(
        contributors=[existing_account], payloads=[page(1, "issues", issues)]
    )
    contributors.load_contributors(spark, store)
    assert rows(
        store.read("contributors"), "cntrb_login", "cntrb_type", "size(aliases)"
    ) == [("ann", "User", 1)]
    assert rows(store.read("rejected/contributors"), "problem") == [
        ("user_id_out_of_range",)
    ]


def test_contributors_never_fetched_are_refreshed_first(spark, store_of):
    event = {"id": "12", "repo": {"url": "u"}, "created_at": "2024-12-30T00:00:00Z"}
    store = store_of(
        contributors=[
            {"cntrb_id": make_contributor_key(user_id), "cntrb_login": f"user{user_id}"}
            for user_id in (1, 2)
        ],
        payloads=[
            page(
                1, "user_events", [event], subject=make_contributor_key(1), repo_id=None
            )
        ],
    )
    queue = rows(
        contributors.contributors_to_refresh(spark, store),
        "position",
        "cntrb_login",
        "newest_event",
    )
    assert queue == [(1, "user2", None), (2, "user1", at("2024-12-30"))]


def test_views_combine_loaded_and_nested_reviews_and_commits(spark, store_of):
    nested_reviews = [
        {"pr_review_src_id": 1, "pr_review_state": "PENDING"},
        {"pr_review_state": "COMMENTED"},
    ]
    store = store_of(
        repos=[repo(1)],
        commits=[commit(1), commit(2), commit(3)],
        pull_requests=[
            {
                **PULL_REQUEST,
                "reviews": nested_reviews,
                "commit_shas": ["h1"],
                "pr_merge_commit_sha": "h3",
            }
        ],
        payloads=[
            page(
                1,
                "reviews",
                [{"id": 1, "state": "APPROVED"}, {"id": 2, "state": "DISMISSED"}],
                subject="2",
            ),
            page(
                2,
                "pull_commits",
                [{"sha": "h1"}, {"sha": "h2"}, {"sha": "h3"}],
                subject="2",
            ),
        ],
    )
    pull_request_details.load_reviews(spark, store)
    pull_request_details.load_pull_request_commits(spark, store)
    reviews_df = contributor_actions(spark, store).filter("action LIKE '%review%'")
    assert rows(reviews_df, "substring_index(action, '_', -1)") == [
        ("APPROVED",),
        ("COMMENTED",),
        ("DISMISSED",),
    ]
    assert rows(
        pull_request_response_times(spark, store), "commit_count", "lines_added"
    ) == [(2, 20)]


def test_existing_release_is_never_updated(spark, store_of):
    store = store_of(
        payloads=[
            page(
                5, "releases", [{"id": " R1 ", "name": "first", "description": "notes"}]
            )
        ]
    )
    repo_facts.load_releases(spark, store)
    append_source_rows(
        store.source.path,
        "payloads",
        [page(1, "releases", [{"id": "R1", "name": "other"}, {"id": "R2"}])],
    )
    assert rows(repo_facts.load_releases(spark, store), "release_id", "recency") == [
        ("R1", 1),
        ("R2", 2),
    ]
    assert rows(store.read("releases"), "name", "description")[1] == ("first", "notes")


def test_snapshots_are_appended_and_latest_page_updates_repo(spark, store_of):
    pages = [
        page(1, "repo_info", {"isArchived": False, "parent": {"nameWithOwner": "a/b"}}),
        page(2, "repo_info", {"isArchived": True, "stargazers": {"totalCount": 4}}),
    ]
    store = store_of(repos=[repo(1), repo(2)], payloads=pages)
    assert rows(
        repo_facts.load_repo_info(spark, store), "stars_count", "is_latest"
    ) == [(None, False), (4, True)]
    assert rows(store.read("repos"), "repo_id", "is_archived", "forked_from") == [
        (1, True, None),
        (2, None, None),
    ]
    assert store.read("repo_info").select("repo_info_id").distinct().count() == 2


def test_scorecard_and_badge_json_is_stored_in_full(spark, store_of):
    check = {"name": "Signed", "score": -1, "documentation": {"url": "u"}}
    badge = page(2, "badge", [{"id": 3, "extra": True}])
    store = store_of(
        payloads=[
            page(1, "scorecard", {"score": 4.5, "checks": [check]}),
            badge,
            page(3, "badge", []),
        ]
    )
    scores = rows(repo_facts.load_scorecards(spark, store), "name", "score")
    assert scores == [(repo_facts.OVERALL_SCORE_NAME, 4.5), ("Signed", -1.0)]
    assert (
        json.loads(store.read("scorecards").filter("name = 'Signed'").first().details)
        == check
    )
    assert rows(repo_facts.load_badges(spark, store), "badge_id", "documents") == [
        (3, 1)
    ]
    assert rows(store.read("badges"), "document") == [(badge["body"],)]

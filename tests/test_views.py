import pytest

from forgepulse.metrics.commits import author_code_development
from forgepulse.views import commit_summaries as summaries
from forgepulse.views.actions import contributor_actions, first_contributions
from forgepulse.views.directory import search_repos, user_group_repos
from tests.support import (
    Stopped,
    FaultInjectingStore,
    at,
    commit,
    make_contributor_key,
    repo,
    rows,
)


def test_exclusions_match_literal_suffixes_and_are_scoped_to_their_group(
    spark, store_of
):
    rules = [
        {
            "rule_kind": "exclude_domain",
            "match_text": "bots.test",
            "repo_group_id": 0,
            "is_active": 0,
        },
        {
            "rule_kind": "exclude_email",
            "match_text": "ann@corp.test",
            "repo_group_id": 2,
        },
    ]
    commits = [
        commit(1),
        commit(2, repo_id=2),
        commit(3, "x@robots.test"),
        commit(4, "x@botsXtest"),
    ]
    store = store_of(
        repos=[repo(1), repo(2, group=2)], email_rules=rules, commits=commits
    )
    yearly_df = summaries.repo_commit_summaries(spark, store).filter("grain = 'year'")
    assert rows(yearly_df, "repo_id", "email") == [
        (1, "ann@corp.test"),
        (1, "x@botsXtest"),
    ]


def test_date_role_and_attribution_are_configurable_without_affecting_metrics(
    spark, store_of
):
    commit_row = commit(
        1,
        day="2023-01-01",
        cmt_committer_raw_email="bob@corp.test",
        cmt_committer_date="2024-06-01",
    )
    store = store_of(repos=[repo(1)], commits=[commit_row])
    summaries.repo_commit_summaries(
        spark, store, date_role="author", attribution="committer"
    )
    weekly_df = store.read("repo_summaries/week_of_committers_by_author_date")
    assert rows(weekly_df, "email", "year", "period") == [("bob@corp.test", 2023, 52)]
    assert rows(author_code_development(spark, store), "email") == [("ann@corp.test",)]
    with pytest.raises(ValueError, match="date_role"):
        summaries.repo_commit_summaries(spark, store, date_role="anyone")


def test_only_stale_groups_are_rebuilt_and_stale_flags_persist_after_failure(
    spark, store_of
):
    store = store_of(
        repos=[
            repo(1, group=1, rg_recache=1),
            repo(2, group=2, rg_recache=1),
            repo(3, group=2),
        ],
        commits=[
            commit(1),
            commit(2, repo_id=2),
            commit(3, repo_id=3, cmt_commit_hash="h2"),
        ],
    )
    summaries.unknown_affiliation_cache(spark, store)
    with pytest.raises(Stopped):
        summaries.rebuild_stale_group_summaries(
            spark, FaultInjectingStore(store, "group_summaries/week")
        )
    rebuilt_df = summaries.rebuild_stale_group_summaries(spark, store).filter(
        "grain = 'week'"
    )
    assert rows(rebuilt_df, "repo_group_id", "added", "patches") == [
        (1, 10, 1),
        (2, 20, 1),
    ]

    store.write("commits", store.read("commits").limit(0))
    store.write(
        "repos",
        store.read("repos").selectExpr(
            "* EXCEPT (rg_recache)", "int(repo_id = 1) AS rg_recache"
        ),
    )
    summaries.unknown_affiliation_cache(spark, store)
    assert summaries.rebuild_stale_group_summaries(spark, store).isEmpty()
    assert rows(store.read("group_summaries/month"), "repo_group_id") == [(2,)]
    assert rows(store.read("unknown_affiliations"), "repo_group_id", "role") == [
        (2, "author"),
        (2, "committer"),
    ]
    summaries.rebuild_stale_group_summaries(spark, store, all_groups=True)
    assert store.read("group_summaries/month").isEmpty()


def test_undated_actions_rank_first_and_accounts_merge_by_canonical_email(
    spark, store_of
):
    accounts = [
        {
            "cntrb_id": make_contributor_key(1),
            "cntrb_email": "other@x",
            "cntrb_canonical": "ann@corp.test",
        },
        {
            "cntrb_id": make_contributor_key(2),
            "cntrb_email": "ann@corp.test",
            "cntrb_canonical": "ann@corp.test",
        },
    ]
    issues = [
        {
            "issue_id": n,
            "repo_id": 1,
            "reporter_id": make_contributor_key(n),
            "created_at": at("2024-01-01"),
        }
        for n in (1, 2)
    ]
    store = store_of(
        repos=[repo(1)], contributors=accounts, issues=issues, commits=[commit(1)]
    )
    ranked_actions = rows(
        contributor_actions(spark, store), "cntrb_id", "action_rank", "action"
    )
    assert ranked_actions == [
        (make_contributor_key(1), 1, "commit"),
        (make_contributor_key(1), 2, "issue_opened"),
        (make_contributor_key(2), 1, "issue_opened"),
    ]
    first_actions = rows(
        first_contributions(spark, store), "cntrb_id", "action_rank", "action"
    )
    assert first_actions == [
        (make_contributor_key(2), 1, "issue_opened"),
        (make_contributor_key(2), 2, "commit"),
    ]


def test_search_supports_filtering_sorting_and_pagination(spark, store_of):
    store = store_of(
        repos=[
            repo(n, repo_name=name)
            for n, name in enumerate(["a_c", "b_c", "abc", "D_C", None])
        ]
    )
    results_df = search_repos(
        spark, store, "_c", sort_by="repo_name", descending=False, page=0, page_size=2
    )
    assert rows(results_df, "position", "repo_name", "has_next_page") == [
        (1, "D_C", True),
        (2, "a_c", True),
    ]
    assert search_repos(spark, store, "OWNER", sort_by="issues").count() == 5
    with pytest.raises(ValueError, match="cannot sort"):
        search_repos(spark, store, sort_by="colour")


def test_user_group_repos_filters_by_login(spark, store_of):
    store = store_of(
        repos=[repo(1), repo(2)],
        users=[
            {"user_id": 1, "login_name": "ann"},
            {"user_id": 2, "login_name": "bob"},
        ],
        user_groups=[
            {"group_id": 10 * user, "user_id": user, "group_name": "mine"}
            for user in (1, 2)
        ],
        user_repos=[
            {"group_id": group, "repo_id": n}
            for group, n in [(10, 1), (10, 1), (10, 2), (10, 9), (20, 2)]
        ],
    )
    assert rows(user_group_repos(spark, store, "ann"), "repo_id", "group_repos") == [
        (1, 2),
        (2, 2),
    ]
    assert user_group_repos(spark, store).count() == 3

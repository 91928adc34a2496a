from datetime import date

import pyarrow.parquet as pq
import pytest

from forgepulse import Store
from forgepulse.identity.addresses import link_commits_to_contributors
from forgepulse.identity.affiliation import (
    affiliate_commits,
    reapply_changed_aliases,
    refresh_identities,
)
from forgepulse.identity.people import identity_clusters
from forgepulse.identity.resolution import resolve_commit_authors
from forgepulse.operators import hot_keys
from tests.support import (
    assert_matches_sql,
    at,
    commit,
    make_contributor_key,
    append_source_rows,
    page,
    repo,
    rows,
)


def rule(match_text, affiliation, start="1970-01-01", active=1):
    start_date = start and date.fromisoformat(start)
    return {
        "rule_kind": "affiliation",
        "match_text": match_text,
        "affiliation": affiliation,
        "start_date": start_date,
        "is_active": active,
    }


def alias(alias_email, canonical_email, active=1, modified=None):
    return {
        "alias_email": alias_email,
        "canonical_email": canonical_email,
        "cntrb_active": active,
        "cntrb_last_modified": modified and at(modified),
    }


def test_affiliation_uses_only_first_matching_rule_level(spark, store_of):
    rules = [
        rule("corp.test", "Corp"),
        rule("corp.test", "Buyer", "2024-03-05"),
        rule("corp.test", "Zed", "2024-03-05"),
        rule("ann@corp.test", "Own", "2024-06-01"),
        rule("off.test", "Off", active=0),
        rule("odd.edu", None),
    ]
    cases = [
        ("bob@corp.test", "2024-03-04", "Corp"),
        ("bob@deep.lab.corp.test", "2024-03-05", "Buyer"),
        ("ann@corp.test", "2024-05-31", "(Unknown)"),
        ("ann@corp.test", "2024-06-01", "Own"),
        ("bob@CORP.test", "2024-06-01", "(Unknown)"),
        ("bob@corp.test", "", "(Unknown)"),
        ("lab.corp.test", "2024-06-01", "(Unknown)"),
        ("bob@off.test", "2024-06-01", "(Unknown)"),
        ("eve@cs.school.edu", "2024-06-01", "(Academic)"),
        ("eve@odd.edu", "2024-06-01", "(Unknown)"),
    ]
    store = store_of(
        email_rules=rules,
        commits=[commit(n, email, day) for n, (email, day, _) in enumerate(cases)],
    )
    actual = rows(affiliate_commits(spark, store), "cmt_id", "author_affiliation")
    assert actual == [(n, affiliation) for n, (_, _, affiliation) in enumerate(cases)]


def test_affiliation_is_incremental_unless_cleared_and_flags_groups_for_recache(
    spark, store_of
):
    affiliated_commit = commit(
        1, author_email="ann@corp.test", author_affiliation="Earlier"
    )
    store = store_of(
        repos=[repo(1, group=1), repo(2, group=2), repo(3, group=2)],
        email_rules=[rule("corp.test", "Corp")],
        commits=[affiliated_commit, commit(2, repo_id=2)],
    )
    store.write("commits", store.read("commits"))
    assert rows(affiliate_commits(spark, store), "cmt_id", "author_affiliation") == [
        (1, "Earlier"),
        (2, "Corp"),
    ]
    assert rows(store.read("repos"), "repo_id", "rg_recache") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]
    assert rows(affiliate_commits(spark, store, clear=True), "author_affiliation") == [
        ("Corp",),
        ("Corp",),
    ]
    assert store.read("repos").filter("rg_recache = 0").isEmpty()


def test_reapplying_aliases_matches_full_run_and_is_idempotent(spark, small):
    store = Store(spark, small)
    assert not reapply_changed_aliases(spark, store).isEmpty()
    columns = [
        "cmt_id",
        "author_email",
        "author_affiliation",
        "committer_email",
        "committer_affiliation",
    ]
    assert_matches_sql(
        store.read("commits").select(*columns), "affiliate_commits", small
    )
    assert reapply_changed_aliases(spark, store).isEmpty()


def test_refresh_reprocesses_commits_with_new_author_or_committer_alias(
    spark, store_of
):
    store = store_of(
        repos=[repo(1, group=1), repo(2, group=2)],
        email_rules=[rule("corp.test", "Corp")],
        commits=[
            commit(1, "ann@home.test"),
            commit(2, cmt_committer_raw_email="ann@home.test"),
            commit(3, repo_id=2),
        ],
    )
    unflagged_repos_df = store.read("repos")
    refresh_identities(store)
    store.write("repos", unflagged_repos_df)
    account = {
        "cntrb_id": make_contributor_key(1),
        "aliases": [alias("ann@home.test", "ann@corp.test", modified="2025-01-02")],
    }
    append_source_rows(store.source.path, "contributors", [account])
    refresh_identities(store)
    assert rows(
        store.read("commits"),
        "cmt_id",
        "cntrb_id",
        "author_affiliation",
        "committer_affiliation",
    ) == [
        (1, make_contributor_key(1), "Corp", "Corp"),
        (2, None, "Corp", "Corp"),
        (3, None, "Corp", "Corp"),
    ]
    assert rows(store.read("repos"), "repo_id", "rg_recache") == [(1, 1), (2, 0)]


def test_resolved_addresses_become_aliases_and_are_removed_from_unresolved_table(
    spark, store_of
):
    def make_search_page(number, email, *items):
        return page(
            number, "user_search", {"items": items}, subject=email, repo_id=None
        )

    best_match = {"id": 5, "login": "five", "score": 2.0}
    store = store_of(
        contributors=[
            {"cntrb_id": make_contributor_key(5), "cntrb_full_name": "Known Name"}
        ],
        commits=[commit(1, "a@x.test"), commit(2, "b@x.test")],
        payloads=[
            make_search_page(
                1,
                "a@x.test",
                {"id": 4, "score": 9.0},
                best_match,
                {"id": 6, "login": "six", "score": 2.0},
            ),
            make_search_page(2, "b@x.test", best_match),
            make_search_page(3, "b@x.test"),
            page(4, "user_search", {"message": "rate limit"}, subject="a@x.test"),
        ],
    )
    actual = rows(
        resolve_commit_authors(spark, store), "email", "login", "new_contributor"
    )
    assert actual == [("a@x.test", "five", False), ("b@x.test", None, None)]
    assert rows(
        store.read("contributors"),
        "cntrb_full_name",
        "cntrb_email",
        "aliases.alias_email",
    ) == [("Known Name", "a@x.test", ["a@x.test"])]
    assert rows(store.read("unresolved_addresses"), "email") == [("b@x.test",)]

    append_source_rows(
        store.source.path,
        "payloads",
        [make_search_page(4, "b@x.test", {"id": 7, "login": "seven", "score": 1})],
    )
    assert rows(resolve_commit_authors(spark, store), "email", "new_contributor") == [
        ("b@x.test", True)
    ]
    assert store.read("unresolved_addresses").isEmpty()
    assert rows(store.read("contributors"), "cntrb_full_name") == [
        ("Ann",),
        ("Known Name",),
    ]


def test_identity_clusters_use_only_active_aliases(spark, store_of):
    linked = [
        {
            "cntrb_id": make_contributor_key(n),
            "aliases": [alias(f"{n}@x", f"{n + 1}@x")],
        }
        for n in range(40)
    ]
    isolated = [
        {
            "cntrb_id": make_contributor_key(n),
            "cntrb_email": "",
            "aliases": [None, alias("3@x", "4@x", 0)],
        }
        for n in (50, 51)
    ]
    clusters_df = (
        identity_clusters(spark, store_of(contributors=linked + isolated))
        .drop("cntrb_id")
        .distinct()
    )
    assert rows(clusters_df) == [
        (make_contributor_key(0), 40, 41),
        (make_contributor_key(50), 1, 0),
        (make_contributor_key(51), 1, 0),
    ]


@pytest.fixture
def busy_store(store_of, monkeypatch):
    """Return a store of skewed commits sized for 20 tasks; half share one author and have a null committer."""
    monkeypatch.setattr(hot_keys, "TASK_ROWS", 100)
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 10)
    hot_key_commits = [
        commit(n, "ann@home.test", cmt_committer_raw_email=None) for n in range(1000)
    ]
    account = {
        "cntrb_id": make_contributor_key(1),
        "aliases": [alias("ann@home.test", "ann@corp.test", modified="2025-01-02")],
    }
    other_commits = [commit(n, f"{n}@x.test") for n in range(1000, 2000)]
    return store_of(
        commits=hot_key_commits + other_commits,
        contributors=[account],
        email_rules=[rule("corp.test", "Corp")],
    )


def max_rows_per_commit_file(store):
    return max(
        pq.read_metadata(file.removeprefix("file://")).num_rows
        for file in store.read("commits").inputFiles()
    )


def test_linking_bounds_rows_per_task(spark, busy_store):
    actual = rows(
        link_commits_to_contributors(spark, busy_store),
        "cmt_id",
        "cntrb_id",
        "author_email",
    )
    assert actual == [
        (
            (n, make_contributor_key(1), "ann@corp.test")
            if n < 1000
            else (n, None, f"{n}@x.test")
        )
        for n in range(2000)
    ]
    assert max_rows_per_commit_file(busy_store) <= 200


@pytest.mark.parametrize("job", [reapply_changed_aliases, affiliate_commits])
def test_affiliation_bounds_rows_per_task(spark, busy_store, job):
    job(spark, busy_store)
    actual = rows(
        busy_store.read("commits"),
        "cmt_id",
        "author_email",
        "author_affiliation",
        "committer_email",
    )
    assert actual[:1000] == [(n, "ann@corp.test", "Corp", None) for n in range(1000)]
    assert actual[1000:] == [
        (n, f"{n}@x.test", "(Unknown)", f"{n}@x.test") for n in range(1000, 2000)
    ]
    assert max_rows_per_commit_file(busy_store) <= 200

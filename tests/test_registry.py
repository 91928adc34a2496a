import pytest

from forgepulse.registry import collection, moves, registration
from forgepulse.registry.lookups import find_repos
from tests.support import at, page, repo, rows


def test_registering_repos_from_files_is_idempotent(spark, store_of, tmp_path):
    (tmp_path / "new.csv").write_text(
        "repo_group_id,repo_url\n"
        "1,https://lab.example/a/b/new.git\n"
        "1,http://lab.example/a/b/new/\n"
        "1,https://hub.example/owner/repo1.git\n"
        "2,https://hub.example/owner/other\n"
        "1,nonsense\n"
    )
    store = store_of(repos=[repo(1)])
    outcomes = rows(
        registration.register_repos(spark, store, str(tmp_path)), "line_no", "outcome"
    )
    assert outcomes == list(
        enumerate(["added", "known", "known", "bad_group", "bad_url"], 2)
    )
    assert rows(store.read("rejected/repos"), "position", "problem") == [
        (5, "bad_group"),
        (6, "bad_url"),
    ]
    registration.register_repos(spark, store, str(tmp_path))
    new_repos = store.read("repos").filter("repo_id > 1")
    assert rows(new_repos, "repo_git", "platform_id", "rg_name", "core_status") == [
        ("https://lab.example/a/b/new", 2, "group 1", "Pending")
    ]


def test_new_group_accepts_repos_and_existing_group_is_not_renamed(spark, store_of):
    uploads = [
        page(1, "group_csv", "1,renamed\n2,tools"),
        page(2, "repo_csv", "https://hub.example/a/b,2"),
    ]
    store = store_of(repos=[repo(1)], payloads=uploads)
    registration.register_repo_groups(spark, store)
    assert rows(store.read("repo_groups")) == [(1, "group 1"), (2, "tools")]
    assert rows(registration.register_repos(spark, store), "outcome") == [("added",)]


def test_move_detection_handles_reverted_moves_and_deleted_repos(spark, store_of):
    targets = ["x/b", "x/b", "owner/repo1", "x/c"]
    checks = [
        page(hour, "repo_check", {"full_name": name}, status=301)
        for hour, name in enumerate(targets, 1)
    ]
    checks += [
        page(5, "repo_check", {"full_name": ""}, status=301),
        page(6, "repo_check", {}, status=404, repo_id=2),
    ]
    store = store_of(repos=[repo(1), repo(2)], payloads=checks)
    assert rows(
        moves.detect_repo_moves(spark, store),
        "substr(url, 21)",
        "hour(left_at)",
        "core_status",
    ) == [
        ("owner/repo1", 4, None),
        ("owner/repo2", None, "Ignore"),
        ("x/b", 3, None),
        ("x/c", None, None),
    ]
    assert rows(store.read("repos"), "substr(repo_git, 21)", "ml_status") == [
        ("owner/repo2", "Ignore"),
        ("x/c", None),
    ]
    assert store.read("former_repo_urls").count() == 2
    assert rows(store.read("rejected/repo_checks"), "payload_id") == [(5,)]


def test_collection_queue_fills_only_free_slots_and_updates_status(spark, store_of):
    repos = [repo(repo_id, ml_status="Collecting") for repo_id in (1, 2, 3)] + [
        repo(4, ml_status="Error", ml_last_collected=at("2024-01-01")),
        repo(5, ml_status="Error", ml_last_collected=at("2024-02-01")),
        repo(6, ml_status="Error"),
    ]
    store = store_of(repos=repos)
    assert rows(collection.collection_queue(spark, store)) == [
        ("ml", 1, 6, True),
        ("ml", 2, 4, False),
    ]
    statuses = rows(store.read("repos").filter("repo_id > 3"), "repo_id", "ml_status")
    assert statuses == [(4, "Collecting"), (5, "Success"), (6, "Collecting")]
    assert collection.collection_queue(spark, store).isEmpty()


def test_collection_weights_are_written_to_repos_table(spark, store_of):
    repo_row = repo(
        1,
        issue_pr_sum=100,
        commit_sum=100,
        repo_added=at("2024-12-29"),
        core_last_collected=at("2024-12-04"),
    )
    store = store_of(repos=[repo_row])
    collection.collection_weights(spark, store)
    assert rows(
        store.read("repos"), "core_weight", "ml_weight", "round(git_weight, 6)"
    ) == [(116, 19, 2.8)]


def test_find_repos_by_owner_group_and_name(spark, store_of):
    store = store_of(
        repos=[
            repo(
                1,
                group=5,
                rg_name="Tools",
                repo_name="Docs",
                repo_git="https://h.example/ann/Docs.git",
            ),
            repo(
                2,
                group=6,
                rg_name="TOOLS",
                repo_name="Docs",
                repo_git="https://h.example/joanna/Docs",
            ),
            repo(3, group=7, rg_name="Été", repo_name="x", repo_git="nowhere"),
            repo(4, group=7, rg_name="Été", repo_name=None),
        ]
    )
    assert rows(
        find_repos(spark, store), "lookup", "asked_scope", "asked_name", "hit_id"
    ) == [
        ("group", "tools", "", 5),
        ("group", "tools", "", 6),
        ("group", "Été", "", 7),
        ("name", "tools", "docs", 1),
        ("name", "tools", "docs", 2),
        ("name", "Été", "x", 3),
        ("owner", "", "x", 3),
        ("owner", "ann", "Docs", 1),
        ("owner", "ann", "Docs", 2),
        ("owner", "joanna", "Docs", 2),
    ]
    assert rows(
        find_repos(spark, store, "Docs", owner="-ann", storage_folder="/src/")
    ) == [
        (
            "owner",
            "-ann",
            "Docs",
            1,
            5,
            "h.example/ann/Docs.git",
            "/src/5/h.example-ann-DocsDocs",
        )
    ]
    assert rows(find_repos(spark, store, group="tOOls"), "hit_id", "url") == [
        (5, None),
        (6, None),
    ]
    assert find_repos(spark, store, "unknown", group="tools").isEmpty()
    with pytest.raises(ValueError, match="ask by"):
        find_repos(spark, store, owner="ann")

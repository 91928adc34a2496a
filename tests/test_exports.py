import csv
import json
from pathlib import Path

import pytest

from forgepulse import Scope
from forgepulse.exports import nested
from forgepulse.exports.inventory import export_license_inventory, exported_inventory
from forgepulse.exports.matrices import affiliation_year_matrix
from forgepulse.exports.metric_series import export_metric_series
from tests.support import at, commit, make_contributor_key, page, repo, rows


def records(store, name):
    files = Path(store.published(f"exports/{name}").path).rglob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.fixture
def threads(store_of):
    # Synthetic comments that cover JSON serialisation edge cases.
    texts = ['a "quote"\r\n', "\0 \u2028 🎉", None, "", "\\"]
    return store_of(
        issues=[
            {"issue_id": n, "repo_id": 1, "updated_at": at(f"2024-0{n}-01")}
            for n in (1, 2)
        ],
        pull_requests=[
            {
                "pull_request_id": 1,
                "repo_id": 1,
                "reviews": [{"cntrb_id": "z"}, None, {"cntrb_id": "a"}],
            }
        ],
        messages=[
            {
                "msg_id": n,
                "issue_id": 1,
                "msg_text": text,
                "msg_timestamp": at(f"2024-01-0{9 - n}"),
            }
            for n, text in enumerate(texts)
        ],
    )


def test_exports_long_thread_as_single_record_by_default(spark, store_of):
    messages = [
        {"msg_id": n, "issue_id": 1, "msg_timestamp": at("2024-01-01")}
        for n in range(10_001)
    ]
    store = store_of(issues=[{"issue_id": 1, "repo_id": 1}], messages=messages)
    nested.export_nested_threads(spark, store)
    [record] = records(store, "threads")
    assert [message["msg_id"] for message in record["messages"]] == list(range(10_001))


def test_nests_files_and_assignees_without_join_fanout(spark, store_of):
    pulls = [
        {
            "id": 5,
            "number": 2,
            "assignees": [{"id": 2, "login": "bo"}, {"id": 1, "login": "al"}],
        },
        {"id": 6},
    ]
    files = [
        {"path": "b", "additions": 1},
        {"path": "B", "additions": 2, "deletions": 3},
    ]
    store = store_of(
        payloads=[page(1, "pulls", pulls), page(2, "pull_files", files, subject="2")]
    )
    assert rows(nested.export_pull_request_changes(spark, store)) == [
        (1, 5, 2, ["B", "b"], 3, 3, [make_contributor_key(1), make_contributor_key(2)]),
        (1, 6, None, [], 0, 0, []),
    ]
    record = min(records(store, "pull_requests"), key=lambda record: record["src_id"])
    assert [assignee["login"] for assignee in record["assignees"]] == ["al", "bo"]
    assert record["files"][1] == {"file_path": "b", "additions": 1, "deletions": None}


def test_part_size_splits_threads_without_data_loss(spark, threads):
    exported_df = nested.export_nested_threads(spark, threads, part_size=2)
    summary = rows(exported_df, "thread_kind", "thread_id", "people", "message_ids")
    assert summary == [
        ("issue", 1, [], [4, 3, 2, 1, 0]),
        ("issue", 2, [], []),
        ("pull_request", 1, ["a", "z"], []),
    ]
    parts = sorted(
        (record for record in records(threads, "threads") if record["messages"]),
        key=lambda r: r["part"],
    )
    assert [len(part["messages"]) for part in parts] == [2, 2, 1]
    texts = [message["msg_text"] for part in parts for message in part["messages"]]
    assert texts == [
        text
        for _, text in reversed(rows(threads.read("messages"), "msg_id", "msg_text"))
    ]


def test_part_size_splits_reviews_files_and_assignees(
    spark, store_of, small_groups_are_hot
):
    paths = [f"file{n}" for n in range(7)]
    reviews = [
        {"pr_review_src_id": n, "pr_review_submitted_at": at(f"2024-01-0{9 - n}")}
        for n in range(5)
    ]
    store = store_of(
        pull_requests=[
            {
                "pull_request_id": 1,
                "repo_id": 1,
                "pr_src_id": 5,
                "pr_src_number": 2,
                "reviews": reviews,
            }
        ],
        payloads=[
            page(
                1,
                "pulls",
                [
                    {
                        "id": 5,
                        "number": 2,
                        "assignees": [{"id": n, "login": f"u{n}"} for n in (3, 1, 2)],
                    }
                ],
            ),
            page(
                2,
                "pull_files",
                [{"path": path, "additions": 2} for path in reversed(paths)],
                subject="2",
            ),
        ],
    )
    exported_df = nested.export_pull_request_changes(spark, store, part_size=2)
    assert rows(exported_df) == [
        (1, 5, 2, paths, 14, 0, [make_contributor_key(n) for n in (1, 2, 3)])
    ]
    parts = sorted(records(store, "pull_requests"), key=lambda record: record["part"])
    sizes = {
        name: [len(part[name]) for part in parts]
        for name in ("files", "reviews", "assignees")
    }
    assert sizes == {
        "files": [2, 2, 2, 1],
        "reviews": [2, 2, 1, 0],
        "assignees": [2, 1, 0, 0],
    }
    assert [
        review["pr_review_src_id"] for part in parts for review in part["reviews"]
    ] == [4, 3, 2, 1, 0]


def test_thread_export_supports_date_filter_and_keyset_pagination(spark, threads):
    key_columns = ("thread_kind", "thread_id")
    assert rows(
        nested.export_nested_threads(spark, threads, updated_since="2024-02"),
        *key_columns,
    ) == [("issue", 2)]
    remaining_df = nested.export_nested_threads(spark, threads, after=("issue", 1))
    assert rows(remaining_df, *key_columns) == [("issue", 2), ("pull_request", 1)]


def test_metric_series_export_uses_iso_dates_and_includes_catalog(spark, store_of):
    issues = [
        {"issue_id": n, "repo_id": n, "created_at": at("2023-10-11 08:00")}
        for n in (1, 2)
    ]
    store = store_of(repos=[repo(1), repo(2)], issues=issues)
    export_metric_series(
        spark,
        store,
        ["issues_new"],
        Scope(repo_group_id=1, begin="2023-10"),
        period="week",
    )
    [group_row] = [
        record
        for record in records(store, "metric_series")
        if record["scope"] == "group"
    ]
    assert (group_row["week"], group_row["total"], group_row["peak_day_count"]) == (
        "2023-10-09T00:00:00.000Z",
        2,
        2,
    )
    assert {"issues_new", "top_committers"} <= {
        record["metric"] for record in records(store, "metric_catalog")
    }
    with pytest.raises(ValueError, match="only counts"):
        export_metric_series(spark, store, ["issue_backlog"])


def test_inventory_filters_by_repo_and_license(spark, store_of):
    def make_repo_file(repo_id, path, name):
        licence = {"short_name": name, "is_official": True}
        return {
            "repo_id": repo_id,
            "data_collection_date": at("2024-01-01"),
            "file_path": path,
            "licenses": [licence],
        }

    store = store_of(
        repo_files=[
            make_repo_file(1, "a", "MIT"),
            make_repo_file(50_000, "b", "MIT"),
            make_repo_file(50_000, "c", "GPL"),
        ]
    )
    assert export_license_inventory(spark, store, license_name="MIT").count() == 2
    assert rows(exported_inventory(spark, store, 50_000)) == [
        (50_000, "b", ["MIT"], [])
    ]


def read_exported_sheets(store):
    def read_partition(path):
        return list(
            csv.reader(
                line
                for file in sorted(path.glob("part-*"))
                for line in file.open(newline="")
            )
        )

    return {
        path.name: read_partition(path)
        for path in Path(store.published("exports/affiliation_matrix").path).glob(
            "year=*"
        )
    }


def test_matrix_handles_over_10k_groups_and_escapes_employer_names(spark, store_of):
    rule = {
        "rule_kind": "affiliation",
        "match_text": "x.test",
        "is_active": 1,
        "start_date": at("2000-01-01").date(),
    }
    store = store_of(
        repos=[repo(n, group=n) for n in range(10_001)],
        commits=[
            commit(n, "eve@x.test" if n == 5000 else "ann@corp.test", repo_id=n)
            for n in range(10_001)
        ],
        email_rules=[{**rule, "affiliation": 'X, "Inc"'}],
    )
    assert affiliation_year_matrix(spark, store).count() == 10_001
    header, _, employer_row = read_exported_sheets(store)["year=2024"]
    assert header == ["affiliation", *map(str, range(10_001))]
    assert employer_row == ['X, "Inc"', *["0"] * 5000, "10", *["0"] * 5000]


def test_affiliation_matrix_is_partitioned_by_year(spark, store_of):
    commits = [
        commit(1),
        commit(2, "eve@x.edu", repo_id=2),
        commit(3, day="2023-01-01"),
    ]
    store = store_of(repos=[repo(1, group=1), repo(2, group=7)], commits=commits)
    affiliation_year_matrix(spark, store)
    assert read_exported_sheets(store) == {
        "year=2023": [["affiliation", "1", "7"], ["(Unknown)", "10", "0"]],
        "year=2024": [
            ["affiliation", "1", "7"],
            ["(Academic)", "0", "10"],
            ["(Unknown)", "10", "0"],
        ],
    }

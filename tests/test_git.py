from collections import Counter, defaultdict

import pytest

from forgepulse import Scope, Store
from forgepulse.git.headers import FALLBACK_TIMESTAMP, commit_headers
from forgepulse.git.history import git_history_sync
from forgepulse.git.patches import commit_patch_stats, count_diff_lines
from tests.support import assert_same_rows, at, commit, connect_duckdb, log_text, rows


def listed(commit_hash, text, repo_id=1, message=None):
    return {
        "commit_hash": commit_hash,
        "repo_id": repo_id,
        "log_text": text,
        "commit_message": message,
    }


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (
            ["--- a/f", "+++ b/f", "@@ -1 +1 @@", " same", "-old", "+new", "+  \r"],
            ("f", 1, 1, 1),
        ),
        (
            ["-  a long enough line", "+a long enough line", "+a long enough line"],
            ("", 1, 0, 1),
        ),
        (["-  12345678", "+12345678"], ("", 1, 1, 0)),
        (
            ["-a long enough line", " context", "-x", "+a long enough line"],
            ("", 0, 1, 1),
        ),
        (["-a long enough line", "+", "-x", "+a long enough line"], ("", 1, 2, 1)),
        (
            ["deleted file mode 100644", "--- a/f", "+++ /dev/null", "-x"],
            ("(Deleted) f", 1, 1, 0),
        ),
        (["--- /dev/null", "+++ b/f", "+x"], ("f", 1, 1, 0)),
        (["rename from f", "rename to g"], ("g", 0, 0, 0)),
        (["Binary files a/f and b/f differ"], ("", 0, 0, 0)),
    ],
)
def test_counts_diff_lines_for_single_file(lines, expected):
    assert count_diff_lines("\n".join([" a/f b/f", *lines])) == expected


def test_patch_stats_handle_empty_commits_and_duplicate_log_rows(spark, store_of):
    two_file_log = log_text(
        "diff --git a/f b/f\n+++ b/f\n+x\n diff --git in a line\ndiff --git a/g b/g\n+++ b/g\n-y"
    )
    history = [listed("a", two_file_log), listed("a", two_file_log), listed("b", None)]
    history += [
        listed(sha, log_text(parents=parents))
        for sha, parents in {"c": "p q", "d": "p q r"}.items()
    ]
    assert rows(
        commit_patch_stats(spark, store_of(git_log=history)).drop("repo_id")
    ) == [
        ("a", 1, "f", 1, 0, 0),
        ("a", 2, "g", 0, 1, 0),
        ("c", 0, "(Merge commit)", 0, 0, 0),
        ("d", 0, "", 0, 0, 0),
    ]


def test_patch_stats_reconcile_with_raw_diff_line_counts(spark, small):
    expected = []
    history = connect_duckdb(small).sql(
        "SELECT DISTINCT repo_id, commit_hash, log_text FROM git_log"
    )
    for repo_id, commit_hash, text in history.fetchall():
        if text is not None:
            lines = [
                line
                for line in text.split("\n")
                if not line.startswith(("--- a/", "+++ b/"))
            ]
            counts = Counter(
                line[:1] if line.strip() != "+" or line[0] != "+" else "blank"
                for line in lines
            )
            num_files = max(text.count("\ndiff --git"), 1)
            expected.append(
                (
                    repo_id,
                    commit_hash,
                    num_files,
                    counts["+"] + counts["blank"],
                    counts["+"] - counts["-"],
                )
            )
    totals_df = commit_patch_stats(spark, small).selectExpr(
        "*", "added + whitespace AS plus", "added - removed AS net"
    )
    totals_df = (
        totals_df.selectExpr("*", "1 AS one")
        .groupBy("repo_id", "commit_hash")
        .sum("one", "plus", "net")
    )
    assert_same_rows(totals_df, expected)


def test_repairs_malformed_headers(spark, store_of):
    # Synthetic headers, deliberately malformed.
    history = [
        listed(
            "a", log_text("+author_name: Eve", name="ann@corp.test@host", email="Ann")
        ),
        listed("b", log_text(date=" 2024-03-10 02:30:00 -0045")),
        listed("c", log_text(date="2024-03-05 10:00:00 +1600")),
        listed("d", log_text(date="2024-02-30 10:00:00 +0000")),
    ]
    authors_df = commit_headers(spark, store_of(git_log=history)).filter(
        "role = 'author'"
    )
    assert rows(authors_df.select("name", "raw_email").distinct()) == [
        ("Ann", "ann@corp.test")
    ]
    assert rows(
        authors_df, "commit_hash", "commit_time", "zone_repaired", "day(local_day)"
    ) == [
        ("a", at("2024-03-05 08:30"), False, 5),
        ("b", at("2024-03-10 03:15"), False, 10),
        ("c", at("2024-03-05 10:00"), True, 5),
        ("d", FALLBACK_TIMESTAMP, False, None),
    ]


def test_sync_reports_each_outcome_and_leaves_other_repos_unchanged(spark, store_of):
    text = log_text("diff --git a/f b/f\n+++ b/f\n+x")
    history = [
        listed("h1", None),
        listed("h2", text, message=" redone\n"),
        listed("new", text),
        listed("lost", None),
    ]
    store = store_of(
        commits=[
            commit(1),
            commit(2),
            commit(3),
            commit(4, repo_id=2),
            commit(5, repo_id=3),
        ],
        git_log=[*history, listed("ignored", text, repo_id=3)],
    )
    assert rows(
        git_history_sync(spark, store, Scope([1, 2])), "commit_hash", "outcome", "added"
    ) == [
        ("h1", "kept", 10),
        ("h2", "replaced", 1),
        ("h3", "trimmed", 0),
        ("lost", "unread", 0),
        ("new", "added", 1),
    ]
    stored_rows = rows(
        store.read("commits"), "cmt_commit_hash", "least(cmt_id, 6)", "cmt_author_date"
    )
    assert stored_rows == [
        (*row, "2024-03-05")
        for row in [("h1", 1), ("h2", 6), ("h4", 4), ("h5", 5), ("new", 6)]
    ]
    assert rows(store.read("commit_messages")) == [(1, "h2", "redone")]
    assert rows(store.read("unread_commits")) == [(1, "lost")]
    assert rows(store.read("commits_without_message"), "commit_hash") == [
        ("h1",),
        ("h4",),
        ("h5",),
        ("new",),
    ]


def test_sync_report_matches_commits_table(spark, small):
    store = Store(spark, small)
    report_df = git_history_sync(spark, store)
    commit_totals = defaultdict(lambda: (0, 0, 0, 0))
    columns = (
        "repo_id",
        "cmt_commit_hash",
        "1",
        "cmt_added",
        "cmt_removed",
        "cmt_whitespace",
    )
    for repo_id, commit_hash, *counts in rows(store.read("commits"), *columns):
        commit_totals[repo_id, commit_hash] = tuple(
            map(sum, zip(commit_totals[repo_id, commit_hash], counts))
        )
    commit_keys = connect_duckdb(small).sql(
        """SELECT repo_id, commit_hash FROM git_log
        UNION SELECT repo_id, cmt_commit_hash FROM commits SEMI JOIN git_log USING (repo_id)"""
    )
    assert_same_rows(
        report_df.drop("outcome"),
        [(*key, *commit_totals[key]) for key in commit_keys.fetchall()],
    )
    assert store.read("commits").groupBy("cmt_id").count().filter("count > 1").isEmpty()

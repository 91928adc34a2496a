"""Tests that small requests and batches avoid unnecessary scans and computation."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from forgepulse import Scope, Store
from forgepulse.cli import discover_jobs
from forgepulse.plans.collection import (
    CORE_KINDS,
    core_collection_run,
    git_collection_run,
)
from forgepulse.views.commit_summaries import repo_commit_summaries
from tests.support import commit, log_text, get_physical_plan, repo, rows

PER_THREAD_JOBS = """
    issue_health issue_lifetimes pull_request_response_times pull_request_monthly_times pull_request_monthly_effort
    pull_request_first_response_report pull_request_review_summary pull_request_features export_nested_threads
""".split()


def get_operators_after_scans(plan, tables):
    """For each scan of ``tables``, yield the operators from that scan to the plan root, in execution order."""
    stack = []
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        stack = [node for node in stack if node[0] < depth] + [(depth, line[depth:])]
        if re.search(rf"FileScan.*/({'|'.join(tables)})\.parquet", line):
            yield [operator for _, operator in reversed(stack)]


@pytest.mark.parametrize("name", PER_THREAD_JOBS)
def test_comments_and_events_are_filtered_to_scope_before_aggregation(
    spark, tiny, written_plans, name
):
    plans = [
        get_physical_plan(discover_jobs()[name](spark, tiny, Scope([2]))),
        *written_plans,
    ]
    paths = [
        path
        for plan in plans
        for path in get_operators_after_scans(plan, ["messages", "thread_events"])
    ]
    assert paths
    for path in paths:
        assert "LeftSemi" in next(
            operator
            for operator in path
            if re.search("Join|Aggregate|Window", operator)
        )


def test_core_run_parses_each_payload_kind_once(spark, tiny, written_plans):
    core_collection_run(spark, tiny)
    assert sum(plan.count("from_json(") for plan in written_plans) == len(CORE_KINDS[1])


def test_git_run_compares_histories_once_and_counts_files_once_for_all_grains(
    spark, store_of, written_plans
):
    log_rows = [
        {"repo_id": 1, "commit_hash": "h1"},
        {"repo_id": 1, "commit_hash": "h4", "log_text": log_text()},
    ]
    store = store_of(
        repos=[repo(1), repo(2)],
        commits=[commit(1), commit(2), commit(3, repo_id=2)],
        git_log=log_rows,
    )
    git_collection_run(spark, store)
    assert (
        sum(
            bool(re.search(r"Join \[[^]]*commit_hash.*LeftSemi", plan))
            for plan in written_plans
        )
        == 1
    )
    # Once for repositories and once for groups.
    assert (
        sum(
            bool(re.search(r"Aggregate.*affiliation.*cmt_filename", plan))
            for plan in written_plans
        )
        == 2
    )


def test_commit_summaries_are_consistent_for_hot_and_regular_author_keys(
    spark, store_of, small_groups_are_hot
):
    days = ["2024-03-05", "2024-03-06", "2024-03-20", "2024-04-02"]
    hot_rows = [
        commit(n, "bot@corp.test", day, cmt_filename=f"{n % 2}.py")
        for n, day in enumerate(days)
    ]
    regular_rows = [commit(8, cmt_commit_hash="h9", cmt_filename=None), commit(9)]
    result_df = repo_commit_summaries(
        spark, store_of(repos=[repo(1)], commits=hot_rows + regular_rows)
    ).filter("grain <> 'week'")
    assert rows(result_df, "left(email, 3)", "period", "added", "files", "patches") == [
        ("ann", 0, 20, 1, 1),
        ("ann", 3, 20, 1, 1),
        ("bot", 0, 40, 2, 4),
        ("bot", 3, 30, 2, 3),
        ("bot", 4, 10, 1, 1),
    ]


class ReadTrackingStore(Store):
    """Store that records the input files of every scan, keyed by table name."""

    def __init__(self, *args):
        super().__init__(*args)
        self.files = defaultdict(set)

    def _scan(self, name, paths):
        df = super()._scan(name, paths)
        self.files[name].update(df.inputFiles())
        return df


def test_incremental_batch_across_many_repos_scans_small_fraction_of_history(
    spark, tmp_path
):
    def append_events(start_id, count, months):
        ts_expr = f"TIMESTAMP_NTZ '2024-12-20' - make_interval(0, int(id DIV 2000 % {months}))"
        columns = (
            "id AS event_id",
            "id % 2000 AS repo_id",
            f"{ts_expr} AS created_at",
            "created_at data_collection_date",
        )
        events_df = spark.range(start_id, start_id + count).selectExpr(*columns)
        events_df.write.mode("append").parquet(str(tmp_path / "thread_events.parquet"))

    store = ReadTrackingStore(spark, str(tmp_path), str(tmp_path / "store"))
    for start_id, count, months in [(0, 240_000, 30), (240_000, 2000, 1)]:
        append_events(start_id, count, months)
        counts_df = discover_jobs()["stream_late_events"](spark, store)
    assert counts_df.selectExpr("sum(on_time)").first()[0] == 242_000
    scanned_files = store.files["arrived_events"] | store.files["late_events"]
    assert (
        sum(
            pq.read_metadata(file.removeprefix("file://")).num_rows
            for file in scanned_files
        )
        == 8000
    )

"""Tests for invariants shared by all jobs."""

import inspect

import pytest

from forgepulse import Store
from forgepulse.cli import discover_jobs
from tests.support import append_source_rows, get_physical_plan, collect_written_tables

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if all(
        param.default is not param.empty
        for param in list(inspect.signature(job).parameters.values())[2:]
    )
}

# Jobs that upsert into tables, rather than rebuilding them or consuming a queue.
UPSERT_JOBS = [
    name for name in JOBS if name.startswith(("load_", "register_", "scan_", "stream_"))
] + [
    "affiliate_commits",
    "confidence_band_insights",
    "core_collection_run",
    "dependency_libyear",
    "detect_repo_moves",
    "git_history_sync",
    "link_commits_to_contributors",
    "message_insights_run",
    "metric_anomalies",
    "reapply_changed_aliases",
    "rebuild_stale_group_summaries",
    "resolve_commit_authors",
    "secondary_collection_run",
    "unknown_affiliation_cache",
]


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_upsert_jobs_are_idempotent(spark, tiny, together, name):
    def check_job(job_name):
        store = Store(spark, tiny)
        JOBS[job_name](spark, store)
        first_run_tables = collect_written_tables(store)
        JOBS[job_name](spark, store)
        assert first_run_tables and collect_written_tables(store) == first_run_tables

    together(check_job)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("empty")
    tables = "repos contributors email_rules commits git_log issues pull_requests thread_events messages repo_info"
    for table in [*tables.split(), "repo_files", "payloads"]:
        append_source_rows(source_dir, table, [])
    return str(source_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_and_plans_have_no_cross_joins(
    spark, empty_tables, written_plans, together, name
):
    def check_job(job_name):
        result_df = JOBS[job_name](spark, empty_tables)
        assert result_df.filter(
            "known > 0" if job_name == "merge_factors" else "true"
        ).isEmpty()
        for plan in [*written_plans, get_physical_plan(result_df)]:
            assert (
                "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
            )
            assert "BatchEvalPython" not in plan

    together(check_job)

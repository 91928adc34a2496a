"""The end-to-end collection cycle, from landed data to refreshed views.

Every stage is an idempotent write that builds on the tables written by earlier stages, so an interrupted cycle can be
resumed by rerunning it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from forgepulse.ingest.repo_facts import (
    load_badges,
    load_clones,
    load_releases,
    load_repo_info,
)
from forgepulse.operators.joins import semi_join, left_join_all
from forgepulse.operators.ranking import first_per_key
from forgepulse.plans import collection
from forgepulse.plans.refresh import refresh_views
from forgepulse.registry.collection import collection_queue, collection_weights
from forgepulse.registry.moves import (
    detect_repo_moves,
    repo_checks,
    mark_missing_repos_ignored,
)
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, Store, open_store

_COUNT_COLUMN_TABLES = {
    "events": "thread_events",
    "messages": "messages",
    "releases": "releases",
}


def full_collection_cycle(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    due_only: bool = False,
    moves: bool = True,
    core: bool = True,
    secondary: bool = True,
    git: bool = True,
) -> DataFrame:
    """Detect moves, run the core, secondary and git phases for both platforms, then refresh weights and views.

    ``moves`` and each phase can be disabled. With ``due_only``, the queue is filled first, and each phase processes
    only its repositories in status ``Collecting``, including any left by an interrupted cycle. Landed data for a
    deleted repository is still loaded, but all its phases end as ``Ignore``.

    Returns each repository's URL, totals, latest star count and statuses after the cycle.
    """
    store = open_store(spark, source)
    if moves:
        detect_repo_moves(spark, store)
    if due_only:
        phase_flags = {"core": core, "secondary": secondary, "git": git}
        collection_queue(
            spark,
            store,
            as_of,
            phases=[phase for phase, is_enabled in phase_flags.items() if is_enabled],
        )

    def get_phase_store(phase: str) -> Store:
        return _filter_to_collecting_repos(store, phase) if due_only else store

    if core:
        core_store = get_phase_store("core")
        thread_loaders = collection.core_collection_run, collection.lab_collection_run
        for load in (
            *thread_loaders,
            load_repo_info,
            load_releases,
            load_clones,
            load_badges,
        ):
            load(spark, core_store)
    if secondary:
        collection.secondary_collection_run(spark, get_phase_store("secondary"))
    if git:
        collection.git_collection_run(spark, get_phase_store("git"), as_of=as_of)
    if moves:
        store.write(
            "repos",
            mark_missing_repos_ignored(
                store.read("repos"), repo_checks(store.read("payloads"))
            ),
        )
    collection_weights(spark, store, as_of)
    return _build_report(store, refresh_views(spark, store))


def _filter_to_collecting_repos(store: Store, phase: str) -> Store:
    """Return a store with payloads and git logs filtered to the repositories the phase is collecting."""
    collecting_repos = store.read("repos").filter(f"{phase}_status = 'Collecting'")
    payloads = store.read("payloads")
    # Keep author search payloads, which have no repo_id.
    pages = semi_join(payloads, collecting_repos, "repo_id").unionByName(
        payloads.filter("repo_id IS NULL")
    )
    return store.with_tables(
        payloads=pages,
        git_log=semi_join(store.read("git_log"), collecting_repos, "repo_id"),
    )


def _build_report(store: Store, directory: DataFrame) -> DataFrame:
    newest_first = [
        desc("data_collection_date"),
        desc_nulls_last("payload_id"),
        desc("repo_info_id"),
    ]
    return left_join_all(
        directory.select(
            "repo_id",
            "url",
            "commits_all_time",
            "issues_all_time",
            "pull_requests_all_time",
        ),
        "repo_id",
        *[
            store.read(table).groupBy("repo_id").count().toDF("repo_id", name)
            for name, table in _COUNT_COLUMN_TABLES.items()
        ],
        first_per_key(store.read("repo_info"), ["repo_id"], newest_first).select(
            "repo_id", "stars_count"
        ),
        store.read("repos").select("repo_id", "secondary_status", "git_status"),
    ).fillna(0, list(_COUNT_COLUMN_TABLES))

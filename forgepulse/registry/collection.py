"""Repository collection status: scheduling, priority weights and completeness checks."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    floor,
    inline,
    isnull,
    lit,
    signum,
    struct,
    when,
)

from forgepulse.functions.dates import days_between, timestamp_literal
from forgepulse.operators.joins import left_join_all
from forgepulse.operators.ranking import top_per_group
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.settings import AS_OF, HUB
from forgepulse.sources.store import Source, open_store
from forgepulse.views.directory import compute_repo_totals
from forgepulse.views.latest import get_latest_snapshots

# Until this many days after a collection, age lowers a repository's priority; from then on it raises it.
RECOLLECTION_THRESHOLD_DAYS = 30


@dataclass(frozen=True)
class Phase:
    """A collection phase, with its limit on concurrent repositories and its recollection interval."""

    name: str
    places: int
    interval_days: int
    new_if: str
    size: str = "issue_pr_sum"
    age_weight: float = 1.0

    @property
    def status(self) -> str:
        """The name of the phase's status column in ``repos``."""
        return f"{self.name}_status"

    @property
    def last_collected(self) -> str:
        """The name of the ``repos`` column that holds the phase's last completion time."""
        return f"{self.name}_last_collected"


PHASES = (
    Phase("core", 40, 15, new_if="core_status = 'Pending'"),
    Phase(
        "secondary",
        60,
        10,
        new_if="secondary_status = 'Pending' AND core_status = 'Success'",
    ),
    Phase(
        "git", 30, 10, new_if="git_status = 'Update'", size="commit_sum", age_weight=1.2
    ),
    Phase("ml", 5, 40, new_if="ml_status = 'Pending'"),
)


def collection_queue(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    phases: Collection[str] | None = None,
) -> DataFrame:
    """Fill the free slots of ``phases`` (default: all), write ``collection_queue`` and mark its repos Collecting.

    Failed collections are first reset so that they are retried. New repositories take priority, smallest
    first, followed by those whose last collection is older than the phase's interval, oldest first.
    """
    store = open_store(spark, source)
    repos = store.read("repos").withColumns(
        {phase.status: _status_after_reset(phase) for phase in PHASES}
    )
    states = repos.select(
        "repo_id", inline(array(*[_queue_state(phase, as_of) for phase in PHASES]))
    )

    free_slots = states.groupBy("phase").agg(
        expr("max(places) - count_if(status = 'Collecting') AS free")
    )
    order = [
        desc("full_collection"),
        asc_nulls_last("size"),
        "waiting_since",
        "repo_id",
    ]
    candidates = states.filter("full_collection OR waiting_since IS NOT NULL")
    if phases is not None:
        candidates = candidates.filter(col("phase").isin(list(phases)))
    ranked = top_per_group(
        candidates, ["phase"], order, max(phase.places for phase in PHASES)
    )
    selected = ranked.join(free_slots, "phase").filter("position <= free")
    queue = store.write(
        "collection_queue",
        selected.select("phase", "position", "repo_id", "full_collection"),
    )

    queued_phases = queue.groupBy("repo_id").agg(collect_set("phase").alias("starting"))
    statuses = {
        phase.status: expr(
            f"if(array_contains(starting, '{phase.name}'), 'Collecting', {phase.status})"
        )
        for phase in PHASES
    }
    store.write(
        "repos",
        repos.join(queued_phases, "repo_id", "left")
        .withColumns(statuses)
        .drop("starting"),
    )
    return queue


def collection_weights(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Write each repository's weight per phase to ``repos``. A lower weight means a higher priority.

    The weight is the repository's size minus the fourth power of its wait time, so that small
    repositories go first without starving large ones.
    """
    store = open_store(spark, source)

    def elapsed_days(phase: Phase) -> Column:
        return floor(
            days_between(
                coalesce(phase.last_collected, "repo_added"), timestamp_literal(as_of)
            )
        )

    def compute_weight(phase: Phase) -> Column:
        days_overdue = elapsed_days(phase) - RECOLLECTION_THRESHOLD_DAYS
        urgency = when(
            isnull(phase.last_collected), elapsed_days(phase) ** 4
        ).otherwise(signum(days_overdue) * days_overdue**4)
        return col(phase.size) - phase.age_weight * urgency

    weights = {f"{phase.name}_weight": compute_weight(phase) for phase in PHASES}
    repos = store.write("repos", store.read("repos").withColumns(weights))
    phase_structs = [
        struct(
            lit(phase.name).alias("phase"),
            elapsed_days(phase).alias("days"),
            col(f"{phase.name}_weight").alias("weight"),
        )
        for phase in PHASES
    ]
    return repos.select("repo_id", inline(array(*phase_structs)))


def collection_completeness(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Reconcile the collected issue, pull request and commit counts with those reported by the hub."""
    store = open_store(spark, source)
    repos = store.read("repos", scope).filter(col("platform_id") == HUB)
    reported_counts = repos.join(
        get_latest_snapshots(store.read("repo_info", scope)), "repo_id"
    )
    entities = left_join_all(
        reported_counts, "repo_id", *compute_repo_totals(store, scope)
    ).selectExpr(
        "repo_id",
        "data_collection_date AS snapshot_at",
        """stack(3,
            'issues', issues_count, coalesce(issues_all_time, 0), core_status,
            'pull_requests', pull_request_count, coalesce(pull_requests_all_time, 0), core_status,
            'commits', commit_count, coalesce(commits_all_time, 0), git_status
        ) AS (entity, declared, collected, phase_status)""",
    )
    return entities.selectExpr(
        "repo_id",
        "entity",
        "snapshot_at",
        "declared",
        "collected",
        "if(declared >= 0, declared - collected, NULL) AS missing",
        "if(declared >= 0, (collected + 1D) / (declared + 1D), NULL) AS ratio",
        "phase_status",
    )


def _status_after_reset(phase: Phase) -> Column:
    retry_status = f"if({phase.last_collected} IS NULL, 'Pending', 'Success')"
    return expr(f"if({phase.status} = 'Error', {retry_status}, {phase.status})")


def _queue_state(phase: Phase, as_of: datetime) -> Column:
    is_new = expr(f"({phase.new_if}) IS TRUE")
    last_collected = col(phase.last_collected)
    cutoff = timestamp_literal(as_of - timedelta(days=phase.interval_days))
    is_due = (col(phase.status) == "Success") & (last_collected <= cutoff)
    return struct(
        lit(phase.name).alias("phase"),
        lit(phase.places).alias("places"),
        col(phase.status).alias("status"),
        is_new.alias("full_collection"),
        when(is_new, col(phase.size)).alias("size"),
        when(is_due, last_collected).alias("waiting_since"),
    )

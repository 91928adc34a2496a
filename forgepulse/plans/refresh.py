"""The daily refresh of all materialised views."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forgepulse.dependencies.libyear import libyear_by_month
from forgepulse.metrics.code_size import code_size_and_labor
from forgepulse.session import run_concurrently, sharing
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views.actions import contributor_actions, first_contributions
from forgepulse.views.commit_summaries import daily_commit_counts
from forgepulse.views.directory import repo_directory
from forgepulse.views.threads import (
    pull_request_response_times,
    pull_request_responses,
    thread_assignments,
)

log = logging.getLogger(__name__)

View = Callable[[SparkSession, Store], DataFrame]

VIEWS: dict[str, View] = {
    "repo_directory": repo_directory,
    "daily_commit_counts": daily_commit_counts,
    "contributor_actions": contributor_actions,
    "first_contributions": first_contributions,
    "thread_assignments": thread_assignments,
    "pull_request_responses": pull_request_responses,
    "pull_request_response_times": pull_request_response_times,
    "code_size_and_labor": code_size_and_labor,
    "libyear_by_month": libyear_by_month,
}

_REPORT_SCHEMA = pa.schema([("view", pa.string()), ("error", pa.string())])


def refresh_views(
    spark: SparkSession, source: Source, views: Mapping[str, View] = VIEWS
) -> DataFrame:
    """Rebuild every view as the table ``views/<name>``, and return the repository directory.

    Readers see a view's previous rows until the new write completes. A failed view keeps its previous rows
    and does not block the others; its ``error`` is recorded in ``view_refresh_report``. Inputs shared by
    several views are computed once.
    """
    store = open_store(spark, source)

    def refresh(name: str) -> dict[str, str | None]:
        try:
            store.write(f"views/{name}", views[name](spark, store))
        except Exception as error:
            log.exception("could not refresh the view %s", name)
            return {"view": name, "error": f"{type(error).__name__}: {error}"}
        return {"view": name, "error": None}

    with sharing():
        results = run_concurrently(spark, *[partial(refresh, name) for name in views])
    store.write(
        "view_refresh_report",
        spark.createDataFrame(pa.Table.from_pylist(results, _REPORT_SCHEMA)),
    )
    return store.read("views/repo_directory")

"""The organisations on the hub that own the tracked repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    zeroifnull,
)

from forgepulse.functions.strings import ascii_lower
from forgepulse.functions.urls import organisation
from forgepulse.operators.joins import left_join_all
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.sources.store import Source, open_store
from forgepulse.views.directory import compute_repo_totals


def organisation_overview(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    url: str | None = None,
) -> DataFrame:
    """Return each organisation's number of tracked ``repos`` and distinct ``repo_groups``, and its activity totals.

    The organisation is parsed from the repository's parent URL and lowercased. If ``url`` is an organisation's URL,
    only that organisation is returned; any other URL returns no rows.
    """
    store = open_store(spark, source)
    org_url = regexp_replace("repo_git", r"/[^/]+/?\z", "")
    repos = store.read("repos", scope).withColumn(
        "organisation", ascii_lower(organisation(org_url))
    )
    if url is not None:
        repos = repos.filter(col("organisation") == ascii_lower(organisation(lit(url))))
    totals = [
        zeroifnull(F.sum(f"{name}_all_time")).alias(name)
        for name in ("commits", "issues", "pull_requests")
    ]
    return (
        left_join_all(
            repos.filter("organisation IS NOT NULL"),
            "repo_id",
            *compute_repo_totals(store, scope),
        )
        .groupBy("organisation")
        .agg(
            count("*").alias("repos"),
            count_distinct("repo_group_id").alias("repo_groups"),
            *totals,
        )
    )

"""Detection of repositories that were renamed, transferred or deleted on the hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr

from forgepulse.ingest.merging import quarantine_rejects
from forgepulse.operators.joins import semi_join, anti_join, lookup, union_all
from forgepulse.operators.ranking import with_running_values
from forgepulse.registry.collection import PHASES
from forgepulse.session import cached, run_concurrently, stage
from forgepulse.settings import HUB_HOST
from forgepulse.sources.pages import PAGE_KINDS, filter_pages_by_kind, parse_body
from forgepulse.sources.store import Source, open_store

HTTP_MOVED_PERMANENTLY = 301
HTTP_NOT_FOUND = 404


def detect_repo_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the landed repository checks, and return each repository's URL history.

    A moved repository's URL is updated in ``repos``, and its previous URLs are appended to ``former_repo_urls``.
    A deleted repository is ignored by every phase from then on. Moves without a target are quarantined in
    ``rejected/repo_checks``.
    """
    store = open_store(spark, source)
    repos = store.read("repos")
    with cached(repo_checks(store.read("payloads"))) as checks:
        url_history, _ = run_concurrently(
            spark,
            lambda: stage(build_url_history(repos, checks)),
            lambda: quarantine_rejects(store, "repo_checks", checks),
        )
        # Write the history first: once `repos` is overwritten, the original URL cannot be recovered.
        former_urls = url_history.filter("left_at IS NOT NULL")
        store.append(
            "former_repo_urls",
            anti_join(former_urls, store.read("former_repo_urls"), ["repo_id", "url"]),
        )

        current_urls = url_history.filter("left_at IS NULL").select("repo_id", "url")
        updated_repos = (
            repos.join(current_urls, "repo_id", "left")
            .withColumn("repo_git", col("url"))
            .drop("url")
        )
        saved_repos = store.write(
            "repos", mark_missing_repos_ignored(updated_repos, checks)
        )
    return lookup(
        url_history, saved_repos.select("repo_id", "core_status"), "repo_id", "inner"
    ).selectExpr(
        "repo_id", "url", "left_at IS NULL AS is_current", "left_at", "core_status"
    )


def mark_missing_repos_ignored(repos: DataFrame, checks: DataFrame) -> DataFrame:
    """Set every phase status to ``Ignore`` for repositories with a check that returned HTTP 404."""
    missing_repos = (
        checks.filter(col("status") == HTTP_NOT_FOUND)
        .selectExpr("repo_id", "true AS is_gone")
        .distinct()
    )
    statuses = {
        phase.status: expr(f"if(is_gone, 'Ignore', {phase.status})") for phase in PHASES
    }
    return (
        repos.join(missing_repos, "repo_id", "left")
        .withColumns(statuses)
        .drop("is_gone")
    )


def repo_checks(payloads: DataFrame) -> DataFrame:
    """Return the checks that found a repository moved or missing, with the target ``url`` of each move."""
    checks = filter_pages_by_kind(payloads, "repo_check").filter(
        col("status").isin(HTTP_MOVED_PERMANENTLY, HTTP_NOT_FOUND)
    )
    parsed = checks.select("*", parse_body("body", PAGE_KINDS["repo_check"].shape))
    target_url = f"concat('https://{HUB_HOST}/', nullif(doc.full_name, ''))"
    return parsed.selectExpr(
        "payload_id",
        "kind",
        "fetched_at",
        "CAST(NULL AS int) AS position",
        "repo_id",
        "status",
        f"if(status = {HTTP_MOVED_PERMANENTLY} AND complete, {target_url}, NULL) AS url",
        f"if(status = {HTTP_MOVED_PERMANENTLY} AND url IS NULL, 'move_without_target', NULL) AS problem",
    )


def build_url_history(repos: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per repository and URL, with the time it was last superseded (null for the current URL)."""
    moves = checks.filter("url IS NOT NULL").select(
        "repo_id", "url", "fetched_at", "payload_id"
    )
    initial_urls = repos.selectExpr("repo_id", "repo_git AS url")
    url_events = union_all([semi_join(moves, repos, "repo_id"), initial_urls])
    url_intervals = with_running_values(
        url_events,
        ["repo_id"],
        [desc_nulls_last("fetched_at"), desc("payload_id")],
        before={"next_move": (F.min, col("fetched_at"))},
    )
    left_at = "if(bool_or(next_move IS NULL), NULL, max(next_move)) AS left_at"
    return url_intervals.groupBy("repo_id", "url").agg(expr(left_at))

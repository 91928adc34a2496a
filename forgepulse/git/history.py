"""Sync the stored commits with newly pulled git histories."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, when

from forgepulse.functions.dates import timestamp_literal
from forgepulse.functions.strings import strip, strip_nul_chars
from forgepulse.git.headers import extract_log_header, with_identities
from forgepulse.git.patches import parse_changed_files
from forgepulse.identity.addresses import (
    ROLES,
    aliases,
    get_canonical_addresses,
    with_canonical_address,
)
from forgepulse.identity.affiliation import mark_summaries_stale
from forgepulse.operators.joins import (
    semi_join,
    anti_join,
    split_by_likely_match,
    union_all,
)
from forgepulse.operators.upsert import replace_rows, upsert, with_new_ids
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently, stage
from forgepulse.settings import AS_OF, VERSION
from forgepulse.sources.store import Source, Store, open_store

COMMIT_KEY = ("repo_id", "commit_hash")
LINE_COUNT_COLUMNS = ("added", "removed", "whitespace")


def git_history_sync(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Sync ``commits`` with ``git_log`` for the repositories in the log, and return each commit's ``outcome``.

    A commit with log text is ``added``, or ``replaced`` if an interrupted run left rows for it. A commit without
    log text is ``kept`` if already stored and ``unread`` otherwise. A stored commit that is no longer in the
    history is ``trimmed``. The table is updated in a single write, so a commit is never partially stored.

    Repositories that lose rows are marked stale. Also maintains ``commit_messages`` and writes the backlog tables
    ``unread_commits`` and ``commits_without_message``. Once the tables are partitioned, only the id column is read
    from unaffected partitions, to find the maximum id.
    """
    store = open_store(spark, source)
    sync = HistorySyncResult.plan(store, scope, as_of)

    def write_commits() -> None:
        # Mark stale first: once the commits are written, a retry could not tell which rows were deleted.
        mark_summaries_stale(store, sync.shrunk)
        store.write_near("commits", sync.pulled, sync.applied_to)

    run_concurrently(spark, write_commits, sync.write_messages)
    return sync.outcomes.drop("stored_rows")


@dataclass(frozen=True)
class HistorySyncResult:
    """Holds the ``pulled`` repositories, their ``listed`` commits, per-commit ``outcomes`` and ``synced`` rows."""

    store: Store
    listed: DataFrame
    pulled: DataFrame
    outcomes: DataFrame
    synced: DataFrame

    @classmethod
    def plan(cls, store: Store, scope: Scope, as_of: datetime) -> HistorySyncResult:
        """Read the git histories and diff them against the stored commits, without writing any table.

        Every result is staged, so the diff for the pulled repositories is computed once and reused by later reads.
        """
        log_commits = stage(parse_git_log(store.read("git_log", scope)), compact=True)
        pulled_repos = stage(log_commits.select("repo_id").distinct())
        stored = semi_join(
            store.read_near("commits", pulled_repos), pulled_repos, "repo_id"
        )
        stored = stored.withColumnRenamed("cmt_commit_hash", "commit_hash")
        outcomes = stage(_classify_sync_outcomes(log_commits, stored), compact=True)
        candidate_df, unchanged_df = split_by_likely_match(
            stored, outcomes.filter("outcome IN ('trimmed', 'replaced')"), COMMIT_KEY
        )
        # Only replaced commits can have rows from an earlier sync, so this small candidate set also covers that lookup.
        candidate_df = stage(candidate_df, compact=True)
        incoming_df = file_rows(
            log_commits.filter("files IS NOT NULL"), store.read("contributors")
        )
        synced_parts = [
            semi_join(candidate_df, log_commits.filter("files IS NULL"), COMMIT_KEY),
            unchanged_df,
            _assign_row_ids(
                incoming_df, candidate_df, store.read("commits").select("cmt_id"), as_of
            ),
        ]
        synced_df = stage(
            union_all(synced_parts).withColumnRenamed("commit_hash", "cmt_commit_hash"),
            compact=True,
        )
        return cls(store, log_commits, pulled_repos, outcomes, synced_df)

    @property
    def shrunk(self) -> DataFrame:
        """The outcomes of commits that have fewer rows after the sync."""
        return self.outcomes.filter("file_rows < stored_rows")

    def applied_to(self, stored: DataFrame) -> DataFrame:
        """Return ``stored`` with the pulled repositories' rows replaced by the synced rows."""
        return union_all([anti_join(stored, self.pulled, "repo_id"), self.synced])

    def write_messages(self) -> None:
        """Upsert the commit messages and write the two backlog tables."""
        store = self.store
        new_messages = self.listed.filter("commit_message IS NOT NULL").select(
            *COMMIT_KEY, "commit_message"
        )
        run_concurrently(
            store.spark,
            lambda: store.write_near(
                "commit_messages",
                self.pulled,
                lambda stored: upsert(stored, new_messages, COMMIT_KEY),
            ),
            lambda: self._list_missing_messages(new_messages),
            lambda: store.write(
                "unread_commits",
                self.outcomes.filter("outcome = 'unread'").select(*COMMIT_KEY),
            ),
        )

    def _list_missing_messages(self, new_messages: DataFrame) -> None:
        """Write ``commits_without_message`` in full on the first run, then refresh only the pulled repositories."""
        store = self.store
        table_name = "commits_without_message"

        def find_missing(commits: DataFrame, messages: DataFrame) -> DataFrame:
            hashes = commits.selectExpr(
                "repo_id", "cmt_commit_hash AS commit_hash"
            ).distinct()
            # Distinct hashes have no key skew, so the join can reuse the deduplication shuffle.
            return hashes.join(
                messages.unionByName(new_messages), list(COMMIT_KEY), "left_anti"
            )

        if store.has_written(table_name):
            missing_df = find_missing(
                self.synced, store.read_near("commit_messages", self.pulled)
            )
            store.rewrite(
                table_name,
                self.pulled,
                lambda stored: replace_rows(stored, missing_df, self.pulled),
            )
        else:
            store.write(
                table_name,
                find_missing(
                    self.applied_to(store.read("commits")),
                    store.read("commit_messages"),
                ),
            )


def parse_git_log(git_log: DataFrame) -> DataFrame:
    """Return one row per commit with its message, identities and ``files`` (null if the commit has no log text)."""
    parsed_df = git_log.select(
        *COMMIT_KEY,
        strip(strip_nul_chars("commit_message")).alias("commit_message"),
        extract_log_header("log_text").alias("header"),
        when(isnotnull("log_text"), parse_changed_files("log_text")).alias("files"),
    )
    return with_identities(parsed_df.distinct(), "header").drop("header")


def file_rows(history: DataFrame, contributors: DataFrame) -> DataFrame:
    """Explode parsed commits into one ``commits`` row per file, without assigning ids."""
    canonical_addresses = get_canonical_addresses(aliases(contributors))
    identity_exprs = []
    for role in ROLES:
        history = with_canonical_address(
            history, canonical_addresses, f"{role}.raw_email", f"{role}_email"
        )
        identity_exprs += [
            f"{role}.name AS cmt_{role}_name",
            f"{role}.raw_email AS cmt_{role}_raw_email",
            f"coalesce(string({role}.local_day), '') AS cmt_{role}_date",
            f"{role}.commit_time AS cmt_{role}_timestamp",
            f"{role}_email",
        ]
    return history.selectExpr(
        *COMMIT_KEY,
        *identity_exprs,
        "inline(files) AS (cmt_file_no, cmt_filename, cmt_added, cmt_removed, cmt_whitespace)",
        "'history sync' AS tool_source",
        f"'{VERSION}' AS tool_version",
        "'git_log' AS data_source",
    )


def _assign_row_ids(
    incoming_df: DataFrame, stored: DataFrame, used_ids: DataFrame, as_of: datetime
) -> DataFrame:
    """Assign new ids to incoming rows, keeping the stored row unchanged where an earlier sync wrote a matching one."""
    join_key = [
        *COMMIT_KEY,
        "cmt_file_no",
        "cmt_filename",
        *[f"cmt_{name}" for name in LINE_COUNT_COLUMNS],
    ]
    numbered_df = with_new_ids(incoming_df, join_key, "cmt_id", used_ids).withColumn(
        "data_collection_date", timestamp_literal(as_of)
    )
    existing_df = stored.filter("cmt_file_no IS NOT NULL")
    return union_all(
        [
            semi_join(existing_df, incoming_df, join_key),
            anti_join(numbered_df, existing_df, join_key),
        ]
    )


def _classify_sync_outcomes(log_commits: DataFrame, stored: DataFrame) -> DataFrame:
    stored_totals = stored.groupBy(*COMMIT_KEY).agg(
        count("*").alias("stored_rows"),
        *[F.sum(f"cmt_{name}").alias(name) for name in LINE_COUNT_COLUMNS],
    )
    outcome_expr = """CASE WHEN is_listed IS NULL THEN 'trimmed'
        WHEN files IS NULL THEN if(stored_rows IS NULL, 'unread', 'kept')
        ELSE if(stored_rows IS NULL, 'added', 'replaced') END"""

    def build_total_expr(incoming_expr: str, stored_expr: str, alias: str) -> str:
        return f"coalesce({incoming_expr}, if(is_listed, {stored_expr}, NULL), 0L) AS {alias}"

    joined_df = log_commits.withColumn("is_listed", lit(True)).join(
        stored_totals, list(COMMIT_KEY), "full"
    )
    return joined_df.selectExpr(
        *COMMIT_KEY,
        f"{outcome_expr} AS outcome",
        build_total_expr("array_size(files)", "stored_rows", "file_rows"),
        *[
            build_total_expr(
                f"aggregate(files.{name}, 0L, (a, b) -> a + b)", name, name
            )
            for name in LINE_COUNT_COLUMNS
        ],
        "stored_rows",
    )

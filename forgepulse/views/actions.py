"""Contributor actions per repository, combined from all activity tables.

An *action* is a row of ``repo_id``, ``cntrb_id``, ``action`` and ``created_at``. Events and comments are
attributed to the repository of their stored thread or commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc_nulls_first,
    lit,
    row_number,
)

from forgepulse.functions.dates import leading_day
from forgepulse.functions.strings import packed_hash
from forgepulse.identity.addresses import ensure_author_account_ids
from forgepulse.ingest.pull_request_details import get_all_reviews
from forgepulse.operators.hot_keys import hot_keys, task_count
from forgepulse.operators.joins import (
    semi_join,
    lookup,
    split_by_likely_match,
    sparse_lookup,
    union_all,
)
from forgepulse.operators.ranking import with_running_values
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import shared, stage
from forgepulse.sources.store import Source, Store, open_store

ACTION_COLUMNS = ("repo_id", "cntrb_id", "action", "created_at")

# Number of earliest actions to keep per contributor and repository.
NUM_FIRST_ACTIONS = 7


def contributor_actions(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return all actions in tracked repositories, ranked newest first per contributor and repository.

    Null timestamps rank first, and actions with a null contributor are ranked as one contributor. Ranking and the
    login join share one shuffle by account. Only hot accounts are ranked separately, per repository, to avoid skew.
    """
    store = open_store(spark, source)
    repos = store.read("repos").select("repo_id")
    tracked_actions = stage(
        lookup(get_all_actions(store, scope), repos, "repo_id", "inner"), compact=True
    )
    newest_first = [desc_nulls_first("created_at"), "action"]
    logins = store.read("contributors").selectExpr("cntrb_id", "cntrb_login AS login")
    num_partitions = task_count(spark, tracked_actions.count())
    results = []
    if (hot_accounts := hot_keys(tracked_actions, "cntrb_id")) is not None:
        is_hot = col("cntrb_id").eqNullSafe(col("_hot_key"))
        skewed_actions = stage(
            tracked_actions.join(hot_accounts, is_hot, "left_semi"), compact=True
        )
        tracked_actions = tracked_actions.join(hot_accounts, is_hot, "left_anti")
        ranked = with_running_values(
            skewed_actions,
            ["repo_id", "cntrb_id"],
            newest_first,
            position="action_rank",
        )
        results.append(
            ranked.join(
                broadcast(logins.join(hot_accounts, is_hot, "left_semi")),
                "cntrb_id",
                "left",
            )
        )
    rank = (
        row_number()
        .over(Window.partitionBy("cntrb_id", "repo_id").orderBy(*newest_first))
        .cast("bigint")
    )
    ranked = tracked_actions.repartition(num_partitions, "cntrb_id").withColumn(
        "action_rank", rank
    )
    results.append(ranked.join(logins, "cntrb_id", "left"))
    return union_all(results).select(
        "repo_id", "cntrb_id", "login", "action", "created_at", "action_rank"
    )


def first_contributions(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    count: int = NUM_FIRST_ACTIONS,
) -> DataFrame:
    """Return each contributor's first ``count`` distinct actions per repository, ranked oldest first.

    Accounts that share a canonical email are resolved to the account whose own email is the canonical one.
    """
    store = open_store(spark, source)
    thread_actions = get_thread_actions(store, scope, endings=False)
    actions = union_all(
        [
            thread_actions,
            get_daily_commit_actions(store, scope),
            commit_comments(store, scope),
        ]
    )
    actions = actions.filter("cntrb_id IS NOT NULL AND created_at IS NOT NULL")
    resolved_actions = sparse_lookup(
        actions, _map_to_canonical_accounts(store.read("contributors")), "cntrb_id"
    ).selectExpr(
        "repo_id", "coalesce(main_id, cntrb_id) AS cntrb_id", "action", "created_at"
    )
    # Duplicate actions share a dense rank, so deduplication does not need a separate shuffle before ranking.
    rank = dense_rank().over(
        Window.partitionBy("repo_id", "cntrb_id").orderBy("created_at", "action")
    )
    first_actions = (
        resolved_actions.withColumn("action_rank", rank)
        .filter(f"action_rank <= {count:d}")
        .distinct()
    )
    tracked_actions = semi_join(first_actions, store.read("repos", scope), "repo_id")
    return tracked_actions.select(
        "repo_id", "cntrb_id", "action_rank", "action", "created_at"
    )


def get_all_actions(store: Store, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return commits, reviews, comments and thread open and close events as actions."""
    commits = ensure_author_account_ids(store, store.read("commits", scope)).selectExpr(
        "repo_id",
        "cntrb_id",
        "'commit' AS action",
        "cmt_author_timestamp AS created_at",
        "cmt_commit_hash",
    )
    commits = commits.withColumn("cmt_commit_hash", packed_hash("cmt_commit_hash"))
    reviews = get_all_reviews(store, scope).selectExpr(
        "repo_id",
        "cntrb_id",
        "'pull_request_review_' || pr_review_state AS action",
        "pr_review_submitted_at AS created_at",
    )
    return union_all(
        [
            commits.distinct().drop("cmt_commit_hash"),
            get_thread_actions(store, scope),
            reviews.filter("action IS NOT NULL"),
        ]
    )


def get_thread_actions(store: Store, scope: Scope, endings: bool = True) -> DataFrame:
    """Return the open, close and comment actions for issues and pull requests.

    If ``endings`` is false, pull request merge and close events are excluded. Views that are refreshed together
    reuse a single result of joining all these actions to their repositories.
    """
    pr_end_actions = (
        store.read("thread_events")
        .filter("action IN ('merged', 'closed')")
        .selectExpr(
            "pull_request_id",
            "cntrb_id",
            "'pull_request_' || action AS action",
            "created_at",
        )
    )
    base_actions = [
        get_issue_open_actions(store, scope),
        join_actions_to_issues(
            store, scope, get_issue_close_actions(store), comments(store, "issue")
        ),
        get_pull_request_open_actions(store, scope),
    ]
    pr_comments = comments(store, "pull_request")
    actions = union_all(
        [
            *base_actions,
            join_actions_to_pull_requests(store, scope, pr_end_actions, pr_comments),
        ]
    )
    if endings:
        return shared(actions)
    without_endings = union_all(
        [*base_actions, join_actions_to_pull_requests(store, scope, pr_comments)]
    )
    return shared(actions, alone=without_endings).filter(
        "action NOT IN ('pull_request_merged', 'pull_request_closed')"
    )


def get_issue_open_actions(store: Store, scope: Scope) -> DataFrame:
    """Return an open action for each issue, excluding issues that represent pull requests."""
    issues = store.read("issues", scope).filter("pull_request IS NULL")
    return issues.selectExpr(
        "repo_id", "reporter_id AS cntrb_id", "'issue_opened' AS action", "created_at"
    )


def get_pull_request_open_actions(store: Store, scope: Scope) -> DataFrame:
    """Return an open action for each pull request."""
    return store.read("pull_requests", scope).selectExpr(
        "repo_id",
        "cntrb_id",
        "'pull_request_open' AS action",
        "pr_created_at AS created_at",
    )


def get_daily_commit_actions(store: Store, scope: Scope) -> DataFrame:
    """Aggregate commits into daily actions, timestamped at midnight of the author date, with a ``file_rows`` count."""
    daily_groups = store.read("commits", scope).groupBy(
        "repo_id", "cmt_author_raw_email", "cntrb_id", "cmt_author_date"
    )
    midnight = leading_day("cmt_author_date").cast("timestamp_ntz")
    return ensure_author_account_ids(
        store, daily_groups.agg(F.count("*").alias("file_rows"))
    ).select(
        "repo_id",
        "cntrb_id",
        lit("commit").alias("action"),
        midnight.alias("created_at"),
        "file_rows",
    )


def commit_comments(store: Store, scope: Scope) -> DataFrame:
    """Return comments on stored commits as actions."""
    comment_actions = shared(comments(store, "commit"))
    candidate_commits, _ = split_by_likely_match(
        store.read("commits", scope).select("cmt_id", "repo_id"),
        comment_actions,
        "cmt_id",
    )
    return shared(
        lookup(comment_actions, candidate_commits, "cmt_id", "inner").select(
            *ACTION_COLUMNS
        )
    )


def comments(store: Store, kind: str) -> DataFrame:
    """Return messages of the given kind as actions, with their parent IDs but no ``repo_id`` yet."""
    messages = store.read("messages").filter(col("msg_kind") == kind)
    return messages.selectExpr(
        "issue_id",
        "pull_request_id",
        "cmt_id",
        "cntrb_id",
        f"'{kind}_comment' AS action",
        "msg_timestamp AS created_at",
    )


def get_issue_close_actions(store: Store) -> DataFrame:
    """Return issue close events as actions, with no ``repo_id`` yet."""
    events = store.read("thread_events").filter("action = 'closed'")
    return events.selectExpr(
        "issue_id", "cntrb_id", "'issue_closed' AS action", "created_at"
    )


def join_actions_to_issues(
    store: Store, scope: Scope, *actions: DataFrame
) -> DataFrame:
    """Join actions to issues to add ``repo_id``, dropping close actions for issues that represent pull requests."""
    issues = store.read("issues", scope).select("issue_id", "repo_id", "pull_request")
    joined = lookup(union_all(actions), issues, "issue_id", "inner")
    return joined.filter("action <> 'issue_closed' OR pull_request IS NULL").select(
        *ACTION_COLUMNS
    )


def join_actions_to_pull_requests(
    store: Store, scope: Scope, *actions: DataFrame
) -> DataFrame:
    """Join actions to pull requests to add ``repo_id``, dropping close actions for merged pull requests."""
    pull_requests = store.read("pull_requests", scope).select(
        "pull_request_id", "repo_id", "pr_merged_at"
    )
    joined = lookup(union_all(actions), pull_requests, "pull_request_id", "inner")
    return joined.filter(
        "action <> 'pull_request_closed' OR pr_merged_at IS NULL"
    ).select(*ACTION_COLUMNS)


def _map_to_canonical_accounts(contributors: DataFrame) -> DataFrame:
    """Map each alias account's ``cntrb_id`` to its canonical account's ID, ``main_id``."""
    canonical_accounts = (
        contributors.filter("cntrb_email = cntrb_canonical")
        .groupBy("cntrb_canonical")
        .agg(F.min("cntrb_id").alias("main_id"))
    )
    alias_accounts = lookup(
        contributors, canonical_accounts, "cntrb_canonical", "inner"
    ).filter("main_id <> cntrb_id")
    return alias_accounts.select("cntrb_id", "main_id")

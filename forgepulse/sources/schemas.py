"""Schemas and natural keys for tables that are merged incrementally rather than rebuilt.

Columns that jobs add later may be missing from source files and are read as null. Derived tables that are fully
rebuilt, such as views and model scores, get their schema from the job that builds them and are not declared here.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from functools import cached_property


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema, natural key and optional surrogate key column.

    ``sorted_by`` is the sort column within files, which lets selective scans skip most data pages. Tables with small
    incremental updates set ``partitioned_by`` to an integer SQL expression whose value must never change for a row.
    """

    ddl: str
    key: tuple[str, ...] = ()
    id_column: str | None = None
    sorted_by: str | None = None
    partitioned_by: str | None = None

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to data type."""
        column_defs = re.split(r",\s*(?![^<]*>)", self.ddl.strip())
        return dict(column_def.split(maxsplit=1) for column_def in column_defs)


def _month_partition(time_col: str) -> str:
    return f"zeroifnull(year({time_col}) * 100 + month({time_col}))"


def _bucket_partition(id_col: str, bucket_width: int) -> str:
    """Return SQL mapping ID ranges to 4096 buckets. IDs increase over time, so recent rows span few buckets."""
    return f"zeroifnull(pmod({id_col} DIV {bucket_width}, 4096))"


_REPO_PARTITION = _bucket_partition("repo_id", 256)

# Provenance columns: the job that wrote the row, the library version, the data source and its fetch time.
_PROVENANCE_DDL = "tool_source string, tool_version string, data_source string, data_collection_date timestamp_ntz"

_RAW_INPUT_TABLES = {
    "payloads": TableSpec(
        """payload_id bigint, kind string, repo_id bigint, subject string, fetched_at timestamp_ntz,
        status int, body string"""
    ),
    "rejected": TableSpec(
        "payload_id bigint, kind string, fetched_at timestamp_ntz, position int, problem string"
    ),
    "git_log": TableSpec(
        "commit_hash string, repo_id bigint, commit_message string, log_text string"
    ),
    "repo_files": TableSpec(
        """file_id bigint, repo_id bigint, data_collection_date timestamp_ntz, file_path string,
        programming_language string, total_lines int, code_lines int, comment_lines int, blank_lines int,
        code_complexity int, licenses array<struct<short_name: string, is_official: boolean>>,
        content string""",
        key=("repo_id", "data_collection_date", "file_path"),
        id_column="file_id",
    ),
    "email_rules": TableSpec(
        """rule_id bigint, rule_kind string, match_text string, affiliation string, start_date date,
        is_active int, repo_group_id bigint"""
    ),
    "tagged_sentences": TableSpec(
        "sentence_id bigint, words array<struct<word: string, tag: string>>"
    ),
    "emoticons": TableSpec("emoticon string, meaning string"),
}

_REGISTRY_TABLES = {
    "repos": TableSpec(
        """repo_id bigint, repo_group_id bigint, rg_name string, rg_recache int, platform_id int,
        repo_git string, repo_name string, repo_added timestamp_ntz, primary_language string,
        core_status string, core_last_collected timestamp_ntz,
        secondary_status string, secondary_last_collected timestamp_ntz,
        git_status string, git_last_collected timestamp_ntz,
        ml_status string, ml_last_collected timestamp_ntz,
        issue_pr_sum bigint, commit_sum bigint,
        core_weight double, secondary_weight double, git_weight double, ml_weight double,
        forked_from string, is_archived boolean, repo_recache int""",
        key=("repo_id",),
    ),
    "repo_groups": TableSpec(
        "repo_group_id bigint, rg_name string", key=("repo_group_id",)
    ),
    "former_repo_urls": TableSpec(
        "repo_id bigint, url string, left_at timestamp_ntz", key=("repo_id", "url")
    ),
    "users": TableSpec("user_id bigint, login_name string", key=("user_id",)),
    "user_groups": TableSpec(
        "group_id bigint, user_id bigint, group_name string", key=("group_id",)
    ),
    "user_repos": TableSpec(
        "group_id bigint, repo_id bigint", key=("group_id", "repo_id")
    ),
}

_CONTRIBUTOR_TABLES = {
    "contributors": TableSpec(
        f"""cntrb_id string, cntrb_login string, cntrb_full_name string, cntrb_email string,
        cntrb_canonical string, cntrb_company string, cntrb_type string,
        aliases array<struct<alias_email: string, canonical_email: string, cntrb_active: int,
        cntrb_last_modified: timestamp_ntz>>, {_PROVENANCE_DDL}""",
        key=("cntrb_id",),
    ),
    "contributor_activity": TableSpec(
        f"""event_id bigint, cntrb_id string, repo_git string, repo_name string, category string,
        created_at timestamp_ntz, {_PROVENANCE_DDL}""",
        key=("event_id",),
    ),
}

_SUMMARY_DDL = """email string, affiliation string, year int, period int,
    added bigint, removed bigint, whitespace bigint, files bigint, patches bigint"""

_COMMIT_TABLES = {
    "commits": TableSpec(
        f"""cmt_id bigint, repo_id bigint, cmt_commit_hash string,
        cmt_author_name string, cmt_author_raw_email string,
        cmt_author_date string, cmt_author_timestamp timestamp_ntz,
        cmt_committer_name string, cmt_committer_raw_email string,
        cmt_committer_date string, cmt_committer_timestamp timestamp_ntz,
        cmt_filename string, cmt_added int, cmt_removed int, cmt_whitespace int, cmt_file_no int,
        cntrb_id string, author_email string, author_affiliation string,
        committer_email string, committer_affiliation string, {_PROVENANCE_DDL}""",
        key=("cmt_id",),
        sorted_by="repo_id",
        partitioned_by=_REPO_PARTITION,
    ),
    "commit_messages": TableSpec(
        "repo_id bigint, commit_hash string, commit_message string",
        key=("repo_id", "commit_hash"),
        partitioned_by=_REPO_PARTITION,
    ),
    "commits_without_message": TableSpec(
        "repo_id bigint, commit_hash string",
        key=("repo_id", "commit_hash"),
        partitioned_by=_REPO_PARTITION,
    ),
    # Summaries are replaced for a whole repository or group at a time.
    "repo_summaries": TableSpec(
        f"grain string, repo_id bigint, {_SUMMARY_DDL}",
        key=("repo_id",),
        sorted_by="repo_id",
        partitioned_by=_REPO_PARTITION,
    ),
    "group_summaries": TableSpec(
        f"grain string, repo_group_id bigint, {_SUMMARY_DDL}",
        key=("repo_group_id",),
        partitioned_by=_bucket_partition("repo_group_id", 4),
    ),
    "unknown_affiliations": TableSpec(
        "role string, repo_group_id bigint, email string, domain string, added bigint"
    ),
}

_THREAD_CHILD_TABLE = TableSpec(
    f"""repo_id bigint, thread_kind string, thread_src_id bigint, child_kind string, child_src_id bigint,
    name string, color string, cntrb_id string, {_PROVENANCE_DDL}""",
    key=("repo_id", "thread_kind", "thread_src_id", "child_src_id"),
)

_THREAD_TABLES = {
    "issues": TableSpec(
        f"""issue_id bigint, repo_id bigint, issue_src_id bigint, issue_number bigint, reporter_id string,
        issue_title string, issue_body string, issue_state string, pull_request bigint, comment_count bigint,
        created_at timestamp_ntz, updated_at timestamp_ntz, closed_at timestamp_ntz,
        label_names array<string>, assignee_ids array<string>, closer_id string, {_PROVENANCE_DDL}""",
        key=("repo_id", "issue_src_id"),
        id_column="issue_id",
        sorted_by="repo_id",
        partitioned_by=_bucket_partition("issue_src_id", 1 << 20),
    ),
    "pull_requests": TableSpec(
        f"""pull_request_id bigint, repo_id bigint, pr_src_id bigint, pr_src_number bigint, cntrb_id string,
        pr_src_title string, pr_src_state string, pr_src_author_association string,
        pr_created_at timestamp_ntz, pr_updated_at timestamp_ntz, pr_closed_at timestamp_ntz,
        pr_merged_at timestamp_ntz, pr_merge_commit_sha string,
        pr_head struct<label: string, sha: string>, pr_base struct<label: string, sha: string>,
        commit_shas array<string>, label_names array<string>,
        reviews array<struct<pr_review_src_id: bigint, cntrb_id: string, pr_review_state: string,
        pr_review_submitted_at: timestamp_ntz>>, {_PROVENANCE_DDL}""",
        key=("repo_id", "pr_src_id"),
        id_column="pull_request_id",
        sorted_by="repo_id",
        partitioned_by=_bucket_partition("pr_src_id", 1 << 20),
    ),
    "thread_events": TableSpec(
        f"""event_id bigint, repo_id bigint, event_src_id bigint, issue_id bigint, pull_request_id bigint,
        cntrb_id string, action string, created_at timestamp_ntz, {_PROVENANCE_DDL}""",
        key=("repo_id", "event_src_id"),
        id_column="event_id",
        sorted_by="repo_id",
        partitioned_by=_bucket_partition("event_src_id", 1 << 24),
    ),
    "messages": TableSpec(
        f"""msg_id bigint, repo_id bigint, platform_id int, platform_msg_id bigint, msg_kind string,
        issue_id bigint, pull_request_id bigint, pr_review_src_id bigint, cmt_id bigint, cntrb_id string,
        msg_text string, msg_timestamp timestamp_ntz, sentiment_label int, discourse_label string,
        file_path string, line bigint, {_PROVENANCE_DDL}""",
        key=("platform_id", "platform_msg_id"),
        id_column="msg_id",
        sorted_by="repo_id",
        partitioned_by=_bucket_partition("platform_msg_id", 1 << 20),
    ),
    "thread_labels": _THREAD_CHILD_TABLE,
    "thread_assignees": _THREAD_CHILD_TABLE,
    "thread_review_requests": _THREAD_CHILD_TABLE,
    "pull_request_reviews": TableSpec(
        f"""pr_review_src_id bigint, repo_id bigint, pull_request_id bigint, pr_src_number bigint,
        cntrb_id string, pr_review_state string, pr_review_body string,
        pr_review_submitted_at timestamp_ntz, {_PROVENANCE_DDL}""",
        key=("pr_review_src_id",),
    ),
    "pull_request_commits": TableSpec(
        f"repo_id bigint, pr_src_number bigint, sha string, message string, {_PROVENANCE_DDL}",
        key=("repo_id", "pr_src_number", "sha"),
    ),
    "pull_request_files": TableSpec(
        f"""repo_id bigint, pr_src_number bigint, file_path string, additions bigint, deletions bigint,
        {_PROVENANCE_DDL}""",
        key=("repo_id", "pr_src_number", "file_path"),
    ),
}

_REPOSITORY_FACT_TABLES = {
    "repo_info": TableSpec(
        f"""repo_info_id bigint, repo_id bigint, last_updated timestamp_ntz, stars_count bigint,
        fork_count bigint, watchers_count bigint, commit_count bigint, issues_count bigint,
        pull_request_count bigint, pull_requests_merged bigint, issues_enabled boolean,
        default_branch string, license string, code_of_conduct_file string, payload_id bigint,
        {_PROVENANCE_DDL}""",
        key=("repo_info_id",),
    ),
    "releases": TableSpec(
        f"""release_id string, repo_id bigint, tag_only boolean, name string, description string,
        tag_name string, author string, is_draft boolean, created_at timestamp_ntz,
        published_at timestamp_ntz, {_PROVENANCE_DDL}""",
        key=("release_id",),
    ),
    "clones": TableSpec(
        f"repo_id bigint, clone_time timestamp_ntz, count_clones bigint, unique_clones bigint, {_PROVENANCE_DDL}",
        key=("repo_id", "clone_time"),
    ),
    "badges": TableSpec(
        f"payload_id bigint, repo_id bigint, document string, {_PROVENANCE_DDL}",
        key=("payload_id",),
    ),
    "scorecards": TableSpec(
        f"repo_id bigint, name string, score double, reason string, details string, {_PROVENANCE_DDL}",
        key=("repo_id", "data_collection_date", "name"),
    ),
    "file_stats": TableSpec(
        f"""repo_id bigint, analysis_date timestamp_ntz, file_path string, file_name string,
        programming_language string, total_lines bigint, code_lines bigint, comment_lines bigint,
        blank_lines bigint, code_complexity bigint, {_PROVENANCE_DDL}""",
        key=("repo_id", "analysis_date", "file_path", "file_name"),
    ),
    "imports": TableSpec(
        "repo_id bigint, language string, dep_name string, scan_date timestamp_ntz, dep_count bigint",
        key=("repo_id", "language", "dep_name", "scan_date"),
        partitioned_by=_month_partition("scan_date"),
    ),
    "libyears": TableSpec(
        """repo_id bigint, name string, scan_date timestamp_ntz, ecosystem string, dep_type string,
        requirement string, current_version string, latest_version string, current_release timestamp_ntz,
        latest_release timestamp_ntz, libyear double""",
        key=("repo_id", "name", "scan_date"),
        partitioned_by=_month_partition("scan_date"),
    ),
}

_INSIGHT_TABLES = {
    "message_scores": TableSpec(
        """msg_id bigint, repo_id bigint, msg_timestamp timestamp_ntz, sentiment int, confidence double,
        score double, clean_length int, reconstruction_error double, threshold double, is_novel boolean,
        learned_vectors boolean""",
        key=("msg_id",),
    ),
    "topic_model_runs": TableSpec(
        """model string, parameters string, parameters_hash string, documents bigint,
        training_documents bigint, messages bigint, vocabulary_size int, perplexity double,
        coherence double, diversity double"""
    ),
    "corpus_trainings": TableSpec("trained_at timestamp_ntz"),
    "insight_records": TableSpec(
        "repo_id bigint, metric string, day date, value bigint, pct_change double, score double",
        key=("repo_id", "metric", "day"),
    ),
    "insight_points": TableSpec(
        "repo_id bigint, metric string, day date, value bigint, fresh boolean",
        key=("repo_id", "metric", "day"),
    ),
    "band_insights": TableSpec(
        """repo_id bigint, position int, metric string, day date, value bigint, mean double,
        half_width double, score double""",
        key=("repo_id", "position"),
    ),
}

_EVENT_MATCH_TABLE = TableSpec(
    """repo_id bigint, event_src_id bigint, thread_kind string, thread_number bigint,
    seen_at timestamp_ntz, payload_id bigint, position int, outcome string, matched_at timestamp_ntz""",
    key=("repo_id", "event_src_id"),
    partitioned_by=_REPO_PARTITION,
)

_FETCHED_EVENT_TABLE = TableSpec(
    _THREAD_TABLES["thread_events"].ddl,
    key=("event_id", "data_collection_date"),
    partitioned_by=_month_partition("data_collection_date"),
)

_FEED_ITEM_DDL = """payload_id bigint, kind string, fetched_at timestamp_ntz, fetch_day timestamp_ntz, event_id bigint,
    cntrb_id string, repo_git string, repo_name string, category string, created_at timestamp_ntz"""
_FEED_EVENT_PARTITIONING = _bucket_partition("event_id", 1 << 24)

_STREAM_OUTPUT_TABLES = {
    "distinct_events": TableSpec(
        "repo_id bigint, event_src_id bigint, action string, created_at timestamp_ntz",
        sorted_by="event_src_id",
    ),
    "dedupe_batches": TableSpec(
        "newest_fetch timestamp_ntz, deliveries bigint, backfilled bigint"
    ),
    "dedupe_progress": TableSpec(
        "batch bigint, watermark timestamp_ntz, state_rows bigint, forgotten bigint, dropped_as_late bigint"
    ),
    "thread_landings": TableSpec(
        "repo_id bigint, thread_kind string, thread_number bigint, landed_at timestamp_ntz",
        key=("repo_id", "thread_kind", "thread_number"),
        partitioned_by=_REPO_PARTITION,
    ),
    "event_matches": _EVENT_MATCH_TABLE,
    "matched_events": _EVENT_MATCH_TABLE,
    "unmatched_events": _EVENT_MATCH_TABLE,
    "message_counts": TableSpec(
        "repo_id bigint, window_days int, window_start date, messages bigint, issue_comments bigint",
        key=("repo_id", "window_days", "window_start"),
        partitioned_by=_month_partition("window_start"),
    ),
    "activity_sessions": TableSpec(
        "email string, session_start timestamp_ntz, session_end timestamp_ntz, file_rows bigint, added bigint",
        key=("email", "session_end"),
        partitioned_by=_month_partition("session_end"),
    ),
    "first_actions": TableSpec(
        """repo_id bigint, cntrb_id string, first_at timestamp_ntz, first_action string,
        last_at timestamp_ntz, actions bigint""",
        key=("repo_id", "cntrb_id"),
        partitioned_by=_REPO_PARTITION,
    ),
    "last_closers": TableSpec(
        "issue_id bigint, event_id bigint, closed_at timestamp_ntz, closer_id string, times_closed bigint",
        key=("issue_id",),
        partitioned_by=_bucket_partition("issue_id", 1 << 20),
    ),
    "affiliated_commits": TableSpec(
        """cmt_id bigint, repo_id bigint, cmt_commit_hash string, email string, affiliation string, day date,
        added int, removed int"""
    ),
    "affiliation_totals": TableSpec(
        "repo_id bigint, affiliation string, month date, file_rows bigint, added bigint, removed bigint",
        key=("repo_id", "affiliation", "month"),
        partitioned_by=_month_partition("month"),
    ),
    "feed_items": TableSpec(
        f"{_FEED_ITEM_DDL}, position int",
        key=("fetch_day", "payload_id", "position"),
        partitioned_by=_month_partition("fetch_day"),
    ),
    "taken_feed_items": TableSpec(
        _FEED_ITEM_DDL,
        key=("event_id", "cntrb_id", "fetch_day"),
        partitioned_by=_FEED_EVENT_PARTITIONING,
    ),
    "feed_activity": replace(
        _CONTRIBUTOR_TABLES["contributor_activity"],
        partitioned_by=_FEED_EVENT_PARTITIONING,
    ),
    "feed_days": TableSpec(
        "cntrb_id string, fetch_day timestamp_ntz, newest timestamp_ntz, taken bigint, passed_over bigint",
        key=("cntrb_id", "fetch_day"),
        partitioned_by=_month_partition("fetch_day"),
    ),
    "feed_days_by_month": TableSpec(
        "cntrb_id string, fetch_day timestamp_ntz, newest timestamp_ntz",
        key=("cntrb_id", "fetch_day"),
        partitioned_by=_month_partition("fetch_day"),
    ),
    "arrived_events": _FETCHED_EVENT_TABLE,
    "late_events": _FETCHED_EVENT_TABLE,
    "event_arrivals": TableSpec(
        """repo_id bigint, data_collection_date timestamp_ntz, newest timestamp_ntz, high_mark timestamp_ntz,
        on_time bigint, late bigint""",
        key=("repo_id", "data_collection_date"),
        partitioned_by=_month_partition("data_collection_date"),
    ),
    "event_arrivals_by_month": TableSpec(
        "repo_id bigint, data_collection_date timestamp_ntz, newest timestamp_ntz",
        key=("repo_id", "data_collection_date"),
        partitioned_by=_month_partition("data_collection_date"),
    ),
}

TABLES: dict[str, TableSpec] = (
    _RAW_INPUT_TABLES
    | _REGISTRY_TABLES
    | _CONTRIBUTOR_TABLES
    | _COMMIT_TABLES
    | _THREAD_TABLES
    | _REPOSITORY_FACT_TABLES
    | _INSIGHT_TABLES
    | _STREAM_OUTPUT_TABLES
)


def get_table_definition(table_name: str) -> TableSpec | None:
    """The declaration of a table, if it has one. ``rejected/issues`` shares that of ``rejected``."""
    return TABLES.get(table_name.partition("/")[0])

"""Generate a dirty copy of the test tables, within the limits of the data model.

All data quality issues are synthetic: nulls at every nesting level, dangling or cross-repository foreign keys,
tied and sub-second timestamps, and redelivered pages with missing or modified values.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NULLABLE_COLUMNS = {
    "repos": """rg_recache repo_name primary_language core_status core_last_collected secondary_status
        secondary_last_collected git_status git_last_collected ml_status ml_last_collected issue_pr_sum commit_sum""",
    "contributors": "cntrb_login cntrb_full_name cntrb_email cntrb_canonical cntrb_type aliases",
    "email_rules": "match_text affiliation start_date is_active repo_group_id",
    "commits": "cmt_author_timestamp cmt_committer_timestamp",
    "git_log": "",
    "issues": "reporter_id issue_title issue_body comment_count updated_at closed_at label_names assignee_ids",
    "pull_requests": """cntrb_id pr_src_title pr_src_author_association pr_updated_at pr_closed_at pr_merged_at
        pr_merge_commit_sha pr_head pr_base commit_shas label_names reviews""",
    "thread_events": "issue_id pull_request_id cntrb_id",
    "messages": "issue_id pull_request_id pr_review_src_id cmt_id cntrb_id msg_text",
    "repo_info": """last_updated stars_count fork_count watchers_count commit_count issues_count pull_request_count
        pull_requests_merged license""",
    "repo_files": "programming_language total_lines code_lines comment_lines blank_lines code_complexity licenses",
    "payloads": "repo_id subject body",
}
EDGE_CASE_EMAILS = [
    "",
    "@",
    "a@",
    "a@b@torox.example",
    "edu",
    "x@.edu",
    "torox.example",
    "ü@sub.sub.torox.example",
]
EDGE_CASE_DATES = [
    "",
    "2024-02-30",
    "2024-13-01",
    "24-1-1",
    "2023-01-01 10:00",
    "1969-12-31",
    "2024-12-31",
    "soon",
]


def write_dirty_tables(source_dir: str, target_dir: Path, seed: int = 1) -> Path:
    """Write dirty copies of the source tables to ``target_dir`` and return that path."""
    rng = random.Random(seed)
    for name, nullable_columns in NULLABLE_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name == "payloads":
            rows = _add_redelivered_pages(rows, rng)
        for row in rows:
            row.update(
                {
                    column: _inject_missing_values(row[column], rng)
                    for column in nullable_columns.split()
                }
            )
            if name in ("commits", "thread_events", "messages", "repo_info"):
                _corrupt_row(row, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir


def _inject_missing_values(value, rng: random.Random):
    if rng.random() < 0.08:
        return None
    if isinstance(value, dict):
        return {key: _inject_missing_values(field, rng) for key, field in value.items()}
    if isinstance(value, list):
        return [_inject_missing_values(element, rng) for element in value]
    return value


def _corrupt_row(row: dict, rng: random.Random) -> None:
    for column, value in row.items():
        if rng.random() > 0.05:
            continue
        if column == "repo_id":
            row[column] = rng.choice([1, 2, 999_999])
        elif column in ("issue_id", "pull_request_id"):
            row[column] = rng.choice([1, 2, 3, 999_999])
        elif isinstance(value, datetime):
            jitter = timedelta(microseconds=rng.randrange(10**6))
            row[column] = rng.choice(
                [datetime(2024, 3, 10, 2, 30), datetime(2025, 1, 1), value + jitter]
            )
        elif column.endswith("_raw_email"):
            row[column] = rng.choice(EDGE_CASE_EMAILS)
        elif column in ("cmt_author_date", "cmt_committer_date"):
            row[column] = rng.choice(EDGE_CASE_DATES)
        elif column.endswith("_count"):
            row[column] = rng.choice([0, -1])


def _add_redelivered_pages(pages: list[dict], rng: random.Random) -> list[dict]:
    def corrupt_text_fields(item):
        if not isinstance(item, dict):
            return item
        text_fields = {
            key: rng.choice(["", "\0", "x\0y", item[key]])
            for key in ("title", "body")
            if key in item
        }
        return {**item, **text_fields}

    redelivered_pages = []
    for payload_id, page in enumerate(
        rng.choices(pages, k=len(pages)), max(p["payload_id"] for p in pages) + 1
    ):
        try:
            document = json.loads(page["body"])
            if isinstance(document, list):
                document = [
                    corrupt_text_fields(item)
                    for item in rng.choices(document or [None], k=len(document) + 1)
                ]
            body = json.dumps(_inject_missing_values(document, rng))
        except (TypeError, ValueError):
            body = page["body"]
        fetched_at = page["fetched_at"] + timedelta(
            days=rng.choice([-20, -1, 0, 0, 1, 20])
        )
        redelivered_pages.append(
            {**page, "payload_id": payload_id, "fetched_at": fetched_at, "body": body}
        )
    return pages + redelivered_pages

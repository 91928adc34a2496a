-- uses: page_items
WITH versions AS (
    SELECT 0 AS turn, repo_id, 'issue' AS thread_kind, issue_src_id AS src_id, issue_number AS thread_number,
        reporter_id AS cntrb_id, issue_title AS title, issue_state AS state, created_at, updated_at, closed_at,
        NULL::TIMESTAMP AS merged_at
    FROM issues
    UNION ALL
    SELECT 0, repo_id, 'pull_request', pr_src_id, pr_src_number, cntrb_id, pr_src_title, pr_src_state,
        pr_created_at, pr_updated_at, pr_closed_at, pr_merged_at
    FROM pull_requests
    UNION ALL
    SELECT turn, repo_id, if(kind = 'lab_issues', 'issue', 'pull_request'), (item ->> 'id')::BIGINT AS id,
        (item ->> 'iid')::BIGINT, person, replace(item ->> 'title', chr(0), ''), item ->> 'state',
        timezone('UTC', (item ->> 'created_at')::TIMESTAMPTZ),
        timezone('UTC', (item ->> 'updated_at')::TIMESTAMPTZ),
        timezone('UTC', coalesce(item ->> 'closed_at', item ->> 'merged_at')::TIMESTAMPTZ),
        timezone('UTC', (item ->> 'merged_at')::TIMESTAMPTZ)
    FROM page_items
    WHERE kind IN ('lab_issues', 'lab_merge_requests') AND (item ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, id ORDER BY position) = 1
)
SELECT repo_id, thread_kind, src_id, arg_max(COLUMNS(* EXCLUDE (turn, repo_id, thread_kind, src_id)), turn),
    min(turn) > 0 AS is_new
FROM versions GROUP BY repo_id, thread_kind, src_id HAVING max(turn) > 0

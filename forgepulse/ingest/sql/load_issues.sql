-- uses: page_items
WITH versions AS (
    SELECT 0 AS turn, repo_id, issue_src_id, issue_number, reporter_id, issue_title, issue_body, issue_state,
        comment_count, created_at, updated_at, closed_at
    FROM issues
    UNION ALL
    SELECT turn, repo_id, (item ->> 'id')::BIGINT AS id, (item ->> 'number')::BIGINT, person,
        replace(nullif(item ->> 'title', ''), chr(0), ''), replace(nullif(item ->> 'body', ''), chr(0), ''),
        item ->> 'state', (item ->> 'comments')::BIGINT,
        timezone('UTC', (item ->> 'created_at')::TIMESTAMPTZ),
        timezone('UTC', (item ->> 'updated_at')::TIMESTAMPTZ),
        timezone('UTC', (item ->> 'closed_at')::TIMESTAMPTZ)
    FROM page_items
    WHERE kind = 'issues' AND (item ->> 'id') IS NOT NULL AND (item ->> '$.pull_request.url') IS NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, id ORDER BY position) = 1
)
SELECT repo_id, issue_src_id, arg_max(COLUMNS(* EXCLUDE (turn, repo_id, issue_src_id)), turn),
    min(turn) > 0 AS is_new
FROM versions GROUP BY repo_id, issue_src_id

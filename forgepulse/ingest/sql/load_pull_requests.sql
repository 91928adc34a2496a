-- uses: page_items
WITH versions AS (
    SELECT 0 AS turn, repo_id, pr_src_id, pr_src_number, cntrb_id, pr_src_title, pr_src_state,
        pr_src_author_association, pr_created_at, pr_updated_at, pr_closed_at, pr_merged_at,
        pr_merge_commit_sha, pr_head.sha AS head_sha, pr_base.sha AS base_sha, pr_base.label AS base_label
    FROM pull_requests
    UNION ALL
    SELECT turn, repo_id, (item ->> 'id')::BIGINT AS id, (item ->> 'number')::BIGINT, person,
        replace(item ->> 'title', chr(0), ''), item ->> 'state', item ->> 'author_association',
        timezone('UTC', (item ->> 'created_at')::TIMESTAMPTZ),
        timezone('UTC', (item ->> 'updated_at')::TIMESTAMPTZ),
        timezone('UTC', (item ->> 'closed_at')::TIMESTAMPTZ),
        timezone('UTC', (item ->> 'merged_at')::TIMESTAMPTZ),
        item ->> 'merge_commit_sha', item ->> '$.head.sha', item ->> '$.base.sha', item ->> '$.base.label'
    FROM page_items
    WHERE kind = 'pulls' AND (item ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, id ORDER BY position) = 1
)
SELECT repo_id, pr_src_id, arg_max(COLUMNS(* EXCLUDE (turn, repo_id, pr_src_id)), turn), min(turn) > 0 AS is_new
FROM versions GROUP BY repo_id, pr_src_id

-- uses: contributor_actions, commit_actions
WITH actions AS (
    SELECT repo_id, cntrb_id, action, created_at FROM contributor_actions
    WHERE action IN ('issue_opened', 'issue_closed', 'pull_request_open', 'issue_comment', 'pull_request_comment')
    UNION ALL FROM commit_actions
), mains AS (
    SELECT a.cntrb_id, min(b.cntrb_id) AS main_id
    FROM contributors a JOIN contributors b
        ON b.cntrb_email = a.cntrb_canonical AND b.cntrb_canonical = a.cntrb_canonical
    GROUP BY ALL
), merged AS (
    SELECT DISTINCT repo_id, coalesce(main_id, cntrb_id) AS person, action, created_at
    FROM actions JOIN repos USING (repo_id) LEFT JOIN mains USING (cntrb_id)
    WHERE cntrb_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT repo_id, person AS cntrb_id,
    row_number() OVER (PARTITION BY repo_id, person ORDER BY created_at, action)::INT AS action_rank, action, created_at
FROM merged QUALIFY action_rank <= 7

-- uses: linked_commits, stored_reviews
WITH actions AS (
    SELECT repo_id, cntrb_id, 'commit' AS action, cmt_author_timestamp AS created_at
    FROM linked_commits GROUP BY repo_id, cntrb_id, cmt_author_timestamp, cmt_commit_hash
    UNION ALL
    SELECT repo_id, reporter_id, 'issue_opened', created_at FROM issues WHERE pull_request IS NULL
    UNION ALL
    SELECT i.repo_id, cntrb_id, 'issue_closed', e.created_at
    FROM thread_events e JOIN issues i USING (issue_id) WHERE action = 'closed' AND pull_request IS NULL
    UNION ALL
    SELECT repo_id, cntrb_id, 'pull_request_open', pr_created_at FROM pull_requests
    UNION ALL
    SELECT p.repo_id, e.cntrb_id, 'pull_request_' || action, created_at
    FROM thread_events e JOIN pull_requests p USING (pull_request_id)
    WHERE action = 'merged' OR action = 'closed' AND pr_merged_at IS NULL
    UNION ALL
    SELECT repo_id, cntrb_id, 'pull_request_review_' || pr_review_state, pr_review_submitted_at
    FROM stored_reviews WHERE pr_review_state IS NOT NULL
    UNION ALL
    SELECT i.repo_id, cntrb_id, 'issue_comment', msg_timestamp
    FROM messages JOIN issues i USING (issue_id) WHERE msg_kind = 'issue'
    UNION ALL
    SELECT p.repo_id, m.cntrb_id, 'pull_request_comment', msg_timestamp
    FROM messages m JOIN pull_requests p USING (pull_request_id) WHERE msg_kind = 'pull_request'
)
SELECT repo_id, cntrb_id, cntrb_login AS login, action, created_at,
    row_number() OVER (PARTITION BY repo_id, cntrb_id ORDER BY created_at DESC NULLS FIRST, action) AS action_rank
FROM actions JOIN repos USING (repo_id) LEFT JOIN contributors USING (cntrb_id)

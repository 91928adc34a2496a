-- uses: contributor_actions, commit_actions
SELECT repo_id, day, count(*) AS new_contributors
FROM (
    SELECT repo_id, cntrb_id, min(created_at)::DATE AS day
    FROM (
        SELECT repo_id, cntrb_id, action, created_at FROM contributor_actions
        WHERE action IN ('issue_opened', 'issue_closed')
        UNION ALL FROM commit_actions
    ) JOIN repos USING (repo_id)
    WHERE cntrb_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
GROUP BY ALL

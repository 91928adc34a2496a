-- uses: commit_actions
SELECT repo_id, cntrb_id, count(*) FILTER (action = 'commit') AS commits, count(*) FILTER (action = 'issue') AS issues,
    count(*) FILTER (action = 'comment') AS issue_comments,
    count(*) FILTER (action = 'commit_comment') AS commit_comments, count(*) AS total
FROM (
    SELECT repo_id, cntrb_id, action FROM commit_actions
    UNION ALL
    SELECT repo_id, reporter_id, 'issue' FROM issues WHERE pull_request IS NULL
    UNION ALL
    SELECT i.repo_id, cntrb_id, 'comment' FROM messages JOIN issues i USING (issue_id)
    WHERE msg_kind = 'issue' AND pull_request IS NULL AND reporter_id IS NOT NULL
) JOIN repos USING (repo_id)
WHERE cntrb_id IS NOT NULL GROUP BY ALL

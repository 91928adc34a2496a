WITH counted AS (
    SELECT metric, unnest(['repo', 'group']) AS scope, unnest([repo_id, repo_group_id]) AS scope_id, time::DATE AS day
    FROM (
        SELECT 'issues_new' AS metric, repo_id, created_at AS time FROM issues WHERE pull_request IS NULL
        UNION ALL SELECT 'pull_requests_new', repo_id, pr_created_at FROM pull_requests
        UNION ALL SELECT 'messages', repo_id, msg_timestamp FROM messages
    ) JOIN repos USING (repo_id)
    WHERE time BETWEEN TIMESTAMP '1970-01-01' AND TIMESTAMP '2025-01-01'
)
SELECT metric, scope, scope_id, date_trunc('month', day)::DATE AS month, sum(n)::BIGINT AS total,
    count(*) AS active_days, max(n) AS peak_day_count
FROM (SELECT *, count(*) AS n FROM counted GROUP BY ALL) GROUP BY ALL

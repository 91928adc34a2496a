SELECT repo_group_id, date_trunc('week', created_at)::DATE AS week_start, count(*) FILTER (action = 'merged') AS merged,
    count(*) FILTER (action = 'ready_for_review') AS ready, merged / ready AS rate
FROM thread_events JOIN repos USING (repo_id)
WHERE pull_request_id IN (SELECT pull_request_id FROM pull_requests)
    OR issue_id IN (SELECT issue_id FROM issues WHERE pull_request IS NOT NULL)
GROUP BY repo_group_id, week_start HAVING merged > 0 AND ready > 0

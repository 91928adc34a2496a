SELECT repo_id, count(*) AS issues, count(*) FILTER (issue_state = 'open') AS backlog,
    nullif(avg((issue_state = 'closed')::INT), 0) AS throughput,
    avg(epoch(closed_at - created_at)) AS avg_resolution_seconds,
    avg(trunc(epoch(answered - created_at) / 86400)) AS avg_days_to_first_comment
FROM issues LEFT JOIN (
    SELECT issue_id, min(msg_timestamp) AS answered FROM messages WHERE msg_kind = 'issue' GROUP BY ALL
) USING (issue_id)
WHERE pull_request IS NULL GROUP BY repo_id

SELECT issue_id, i.repo_id, reporter_id, i.created_at,
    trunc(epoch(closed_at - i.created_at))::BIGINT AS duration_seconds,
    trunc(epoch(closed_at - i.created_at) / 86400)::BIGINT AS days_to_close,
    if(issue_state = 'open', trunc(epoch(TIMESTAMP '2025-01-01' - i.created_at) / 86400), NULL)::BIGINT AS open_days,
    coalesce(issue_state = 'open' AND year(updated_at) < 2025, false) AS abandoned,
    count(event_id) AS event_count, max(e.created_at) AS last_event_at
FROM issues i LEFT JOIN thread_events e USING (issue_id) WHERE pull_request IS NULL GROUP BY ALL

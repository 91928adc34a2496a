SELECT repo_id, cntrb_id, min(created_at) AS first_at, first(action ORDER BY created_at, action) AS first_action,
    max(created_at) AS last_at, count(*) AS actions
FROM (
    SELECT repo_id, cntrb_id, action, created_at FROM thread_events
    UNION ALL SELECT repo_id, cntrb_id, 'comment', msg_timestamp FROM messages
)
WHERE cntrb_id IS NOT NULL GROUP BY ALL

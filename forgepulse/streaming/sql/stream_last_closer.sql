SELECT issue_id, event_id, created_at AS closed_at, cntrb_id AS closer_id,
    count(*) OVER (PARTITION BY issue_id) AS times_closed
FROM thread_events WHERE action = 'closed' AND issue_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY created_at DESC, event_id DESC) = 1

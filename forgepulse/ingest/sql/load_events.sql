-- uses: delivered_events, hub_threads
WITH versions AS (
    SELECT turn, repo_id, event_src_id, thread_kind, thread_number, action, person AS cntrb_id, created_at
    FROM delivered_events SEMI JOIN hub_threads USING (repo_id, thread_kind, thread_number)
    QUALIFY row_number() OVER (PARTITION BY payload_id, event_src_id ORDER BY position) = 1
    UNION ALL
    SELECT 0, repo_id, event_src_id, NULL, NULL, action, cntrb_id, created_at FROM thread_events
)
SELECT repo_id, event_src_id, arg_max(COLUMNS(* EXCLUDE (turn, repo_id, event_src_id)), turn),
    min(turn) > 0 AS is_new
FROM versions GROUP BY repo_id, event_src_id HAVING max(turn) > 0

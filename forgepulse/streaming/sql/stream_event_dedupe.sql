-- uses: delivered_events
SELECT DISTINCT repo_id, event_src_id, action, created_at FROM delivered_events WHERE created_at IS NOT NULL

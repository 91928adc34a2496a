-- uses: page_items, lab_threads
WITH delivered AS (
    SELECT *, (item ->> 'id')::BIGINT AS src_id,
        CASE coalesce(item ->> 'noteable_type', item ->> 'target_type')
            WHEN 'Issue' THEN 'issue' WHEN 'MergeRequest' THEN 'pull_request' END AS thread_kind,
        coalesce(item ->> 'noteable_iid', item ->> 'target_iid')::BIGINT AS thread_number
    FROM page_items WHERE kind IN ('lab_notes', 'lab_events') AND (item ->> 'id') IS NOT NULL
), versions AS (
    SELECT turn, if(kind = 'lab_notes', 'note', 'event') AS item_kind, repo_id, src_id, thread_kind,
        thread_number, person AS cntrb_id,
        if(kind = 'lab_notes', replace(item ->> 'body', chr(0), ''), item ->> 'action_name') AS content,
        timezone('UTC', (item ->> 'created_at')::TIMESTAMPTZ) AS created_at
    FROM delivered SEMI JOIN lab_threads USING (repo_id, thread_kind, thread_number)
    QUALIFY row_number() OVER (PARTITION BY payload_id, src_id ORDER BY position) = 1
    UNION ALL
    SELECT 0, 'note', repo_id, platform_msg_id, NULL, NULL, cntrb_id, msg_text, msg_timestamp
    FROM messages WHERE platform_id = 2
    UNION ALL
    SELECT 0, 'event', repo_id, event_src_id, NULL, NULL, cntrb_id, action, created_at FROM thread_events
)
SELECT arg_max(COLUMNS(* EXCLUDE (turn)), turn), min(turn) > 0 AS is_new
FROM versions v GROUP BY v.item_kind, v.src_id, if(v.item_kind = 'event', v.repo_id, NULL) HAVING max(turn) > 0

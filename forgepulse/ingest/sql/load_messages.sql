-- uses: page_items, hub_threads
WITH comments AS (
    SELECT *, if((item ->> 'html_url') LIKE '%/pull/%', 'pull_request', 'issue') AS thread_kind,
        try_cast(string_split(item ->> 'issue_url', '/')[-1] AS BIGINT) AS thread_number
    FROM page_items WHERE kind = 'comments' AND (item ->> 'id') IS NOT NULL
), versions AS (
    SELECT 0 AS turn, platform_msg_id, repo_id, msg_kind, NULL::BIGINT AS thread_number, cntrb_id, msg_text,
        msg_timestamp
    FROM messages WHERE platform_id = 1
    UNION ALL
    SELECT turn, (item ->> 'id')::BIGINT AS id, repo_id, thread_kind, thread_number, person,
        replace(nullif(item ->> 'body', ''), chr(0), ''), timezone('UTC', (item ->> 'created_at')::TIMESTAMPTZ)
    FROM comments SEMI JOIN hub_threads USING (repo_id, thread_kind, thread_number)
    QUALIFY row_number() OVER (PARTITION BY payload_id, id ORDER BY position) = 1
)
SELECT platform_msg_id, arg_max(COLUMNS(* EXCLUDE (turn, platform_msg_id)), turn), min(turn) > 0 AS is_new
FROM versions GROUP BY platform_msg_id HAVING max(turn) > 0

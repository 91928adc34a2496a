-- uses: page_items
WITH versions AS (
    SELECT turn, try_cast(item ->> 'id' AS BIGINT) AS event_id, subject AS cntrb_id,
        item ->> '$.repo.url' AS repo_git, item ->> '$.repo.name' AS repo_name, item ->> 'type' AS category,
        timezone('UTC', (item ->> 'created_at')::TIMESTAMPTZ) AS created_at
    FROM page_items
    WHERE kind = 'user_events' AND subject IN (SELECT c.cntrb_id FROM contributors c)
        AND event_id IS NOT NULL AND repo_git <> ''
    QUALIFY row_number() OVER (PARTITION BY payload_id, event_id ORDER BY position) = 1
)
SELECT event_id, arg_max(COLUMNS(* EXCLUDE (turn, event_id)), turn) FROM versions GROUP BY event_id

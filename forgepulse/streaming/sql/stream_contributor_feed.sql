-- uses: page_items
WITH items AS (
    SELECT subject AS cntrb_id, timezone('UTC', (item ->> 'created_at')::TIMESTAMPTZ) AS time, max(time) OVER (
        PARTITION BY subject ORDER BY fetched_at::DATE GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM page_items WHERE kind = 'user_events' AND (item ->> 'created_at') IS NOT NULL
)
SELECT cntrb_id, count(*) FILTER (mark IS NULL OR time >= mark) AS taken, count(*) FILTER (time < mark) AS passed_over,
    max(time) AS newest_event
FROM items GROUP BY cntrb_id

SELECT repo_id, data_collection_date, high_mark,
    count(*) FILTER (high_mark IS NULL OR created_at >= high_mark - INTERVAL 2 DAY) AS on_time,
    count(*) FILTER (created_at < high_mark - INTERVAL 2 DAY) AS late
FROM (
    SELECT *, max(created_at) OVER (
        PARTITION BY repo_id ORDER BY data_collection_date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark
    FROM thread_events
)
GROUP BY ALL

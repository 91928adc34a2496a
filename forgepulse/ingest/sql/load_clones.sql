-- uses: page_items
SELECT repo_id, clone_time, arg_max((item ->> 'count')::BIGINT, turn) AS count_clones,
    arg_max((item ->> 'uniques')::BIGINT, turn) AS unique_clones
FROM (
    SELECT *, timezone('UTC', (item ->> 'timestamp')::TIMESTAMPTZ) AS clone_time
    FROM page_items WHERE kind = 'clones'
    QUALIFY row_number() OVER (PARTITION BY payload_id, clone_time ORDER BY position) = 1
)
WHERE clone_time IS NOT NULL GROUP BY ALL

-- uses: page_items
WITH items AS (
    SELECT repo_id, fetched_at, payload_id, 0 AS position, 'OSSF_SCORECARD_AGGREGATE_SCORE' AS name,
        (doc ->> 'score')::DOUBLE AS score, NULL::VARCHAR AS reason
    FROM good_pages WHERE kind = 'scorecard' AND json_array_length(doc, '$.checks') > 0
    UNION ALL
    SELECT repo_id, fetched_at, payload_id, position, item ->> 'name', (item ->> 'score')::DOUBLE, item ->> 'reason'
    FROM page_items WHERE kind = 'scorecard'
)
SELECT repo_id, fetched_at AS data_collection_date, name, arg_max(score, payload_id) AS score,
    arg_max(reason, payload_id) AS reason
FROM (FROM items QUALIFY row_number() OVER (PARTITION BY payload_id, name ORDER BY position) = 1)
WHERE name IS NOT NULL GROUP BY ALL

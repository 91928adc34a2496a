-- uses: page_items
SELECT *, (item ->> 'id')::BIGINT AS event_src_id,
    if((item ->> '$.issue.pull_request') IS NULL, 'issue', 'pull_request') AS thread_kind,
    (item ->> '$.issue.number')::BIGINT AS thread_number, item ->> 'event' AS action,
    timezone('UTC', (item ->> 'created_at')::TIMESTAMPTZ) AS created_at
FROM page_items WHERE kind = 'events' AND (item ->> 'id') IS NOT NULL

-- uses: delivered_events
WITH sightings AS (
    SELECT repo_id, event_src_id, thread_kind, thread_number, fetched_at AS seen_at FROM delivered_events
    QUALIFY row_number() OVER (PARTITION BY repo_id, event_src_id ORDER BY turn, position) = 1
), landings AS (
    SELECT repo_id, if(kind = 'pulls', 'pull_request', 'issue') AS thread_kind,
        (item ->> 'number')::BIGINT AS thread_number, min(fetched_at) AS landed_at
    FROM page_items
    WHERE (item ->> 'id') IS NOT NULL
        AND (kind = 'pulls' OR kind = 'issues' AND (item ->> '$.pull_request.url') IS NULL)
    GROUP BY ALL
), known AS (
    SELECT repo_id, 'issue' AS thread_kind, issue_number AS thread_number, true AS is_stored FROM issues
    UNION SELECT repo_id, 'pull_request', pr_src_number, true FROM pull_requests
)
SELECT sightings.*, CASE
    WHEN thread_number IS NULL THEN 'unmappable'
    WHEN is_stored THEN 'stored'
    WHEN landed_at <= seen_at THEN 'landed'
    WHEN landed_at <= seen_at + INTERVAL 15 DAY THEN 'waited'
    ELSE 'unmatched'
END AS outcome, CASE WHEN outcome = 'waited' THEN landed_at WHEN outcome IN ('stored', 'landed') THEN seen_at END
    AS matched_at
FROM sightings
    LEFT JOIN known USING (repo_id, thread_kind, thread_number)
    LEFT JOIN landings USING (repo_id, thread_kind, thread_number)

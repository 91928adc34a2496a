-- uses: load_lab_threads, load_lab_activity
WITH pages AS (
    SELECT repo_id, count(*) FILTER (NOT is_good) AS bad_pages, max(fetched_at) FILTER (is_good) AS newest
    FROM (SELECT *, payload_id IN (SELECT payload_id FROM good_pages) AS is_good FROM payloads)
    WHERE kind IN ('lab_issues', 'lab_merge_requests', 'lab_events', 'lab_notes') GROUP BY repo_id
), held AS (
    SELECT repo_id, 'issue' AS kind FROM issues WHERE pull_request IS NULL
    UNION ALL SELECT repo_id, 'pull_request' FROM pull_requests
    UNION ALL SELECT repo_id, 'event' FROM thread_events
    UNION ALL SELECT repo_id, 'note' FROM messages
    UNION ALL SELECT repo_id, thread_kind FROM load_lab_threads WHERE is_new
    UNION ALL SELECT repo_id, item_kind FROM load_lab_activity WHERE is_new
)
SELECT repo_id, count(*) FILTER (kind = 'issue') AS issues, count(*) FILTER (kind = 'pull_request') AS pull_requests,
    count(*) FILTER (kind = 'event') AS events, count(*) FILTER (kind = 'note') AS messages,
    coalesce(bad_pages, 0) AS bad_pages, coalesce(newest, core_last_collected) AS last_collected,
    if(newest IS NULL, core_status, 'Success') AS core_status
FROM repos LEFT JOIN pages USING (repo_id) LEFT JOIN held USING (repo_id) WHERE platform_id = 2 GROUP BY ALL

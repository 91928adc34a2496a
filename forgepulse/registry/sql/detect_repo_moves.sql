WITH arrivals AS (
    SELECT repo_id, repo_git AS url, NULL AS fetched_at, NULL AS payload_id FROM repos
    UNION ALL
    SELECT repo_id, 'https://hub.example/' || nullif(CASE WHEN json_valid(body) THEN body ->> 'full_name' END, ''),
        fetched_at, payload_id
    FROM payloads WHERE kind = 'repo_check' AND status = 301
), stays AS (
    SELECT *, lead(fetched_at) OVER (PARTITION BY repo_id ORDER BY fetched_at NULLS FIRST, payload_id) AS left_at
    FROM arrivals WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, url ORDER BY fetched_at DESC NULLS LAST, payload_id DESC) = 1
)
SELECT repo_id, url, left_at IS NULL AS is_current, left_at,
    if(EXISTS (FROM payloads p WHERE p.repo_id = stays.repo_id AND kind = 'repo_check' AND status = 404),
        'Ignore', core_status) AS core_status
FROM stays JOIN repos USING (repo_id)

-- uses: described_pull_requests
SELECT pull_request_id, repo_id, merged_status, days AS days_to_first_response,
    coalesce(abs(days - avg(days) OVER repo) > 3 * nullif(stddev_samp(days) OVER repo, 0), false) AS is_outlier
FROM (SELECT *, hours_to_first_response / 24 AS days FROM described_pull_requests)
WHERE pr_closed_at IS NOT NULL AND times > 0
WINDOW repo AS (PARTITION BY repo_id)

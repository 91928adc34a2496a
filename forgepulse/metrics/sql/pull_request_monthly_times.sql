-- uses: described_pull_requests
SELECT repo_id, month, merged_status, count(*) AS pull_requests,
    list_avg([x[2] FOR x IN list(DISTINCT (pr_closed_at, hours_to_close))]) AS avg_hours_to_close,
    list_avg([x[2] FOR x IN list(DISTINCT (pr_closed_at, hours_to_first_response))]) AS avg_hours_to_first_response,
    list_avg([x[2] FOR x IN list(DISTINCT (pr_closed_at, hours_to_last_response))]) AS avg_hours_to_last_response,
    list_avg([x[2] FOR x IN list(DISTINCT (pr_closed_at, mean_gap_hours))]) AS avg_hours_between_responses
FROM described_pull_requests WHERE pr_closed_at IS NOT NULL AND times > 0 GROUP BY repo_id, month, merged_status

-- uses: described_pull_requests
SELECT repo_id, month, merged_status, count(*) AS pull_requests, avg(hours_to_close) / 24 AS avg_days_to_close
FROM described_pull_requests WHERE pr_closed_at IS NOT NULL GROUP BY ALL

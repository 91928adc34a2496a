WITH rates AS (
    SELECT p.repo_id, nullif(count(*) FILTER (action IN ('merged', 'ready_for_review')), 0)
        / nullif(count(*) FILTER (action = 'closed'), 0) AS acceptance_rate
    FROM thread_events JOIN pull_requests p USING (pull_request_id) GROUP BY p.repo_id
)
SELECT repo_id, acceptance_rate, count(pr_merged_at) AS merged,
    coalesce(avg(epoch(pr_merged_at - pr_created_at)) / 86400, -1) AS avg_days_to_merge
FROM pull_requests LEFT JOIN rates USING (repo_id) GROUP BY repo_id, acceptance_rate

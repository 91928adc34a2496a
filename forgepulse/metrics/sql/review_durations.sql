SELECT pull_request_id, repo_id, pr_created_at, pr_merged_at,
    epoch(pr_merged_at - pr_created_at) / 86400 AS days_to_merge
FROM pull_requests WHERE pr_merged_at IS NOT NULL

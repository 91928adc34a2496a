WITH counters AS (
    FROM repo_info WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY last_updated DESC, repo_info_id DESC) = 1
)
SELECT pull_request_id, p.repo_id, list_unique(commit_shas)::BIGINT AS commit_count, count(*) AS comment_count,
    count(DISTINCT m.cntrb_id) AS participants,
    floor(epoch(TIMESTAMP '2025-01-01' - pr_created_at) / 86400)::BIGINT AS age_days,
    list_position(['NONE', 'CONTRIBUTOR', 'COLLABORATOR', 'MEMBER'], pr_src_author_association) - 1
        AS association_level,
    watchers_count, pull_requests_merged / nullif(pull_request_count, 0) AS accept_ratio
FROM pull_requests p LEFT JOIN counters USING (repo_id) JOIN messages m USING (pull_request_id)
WHERE msg_kind = 'pull_request' AND pr_src_state = 'open' AND pr_created_at > TIMESTAMP '2024-06-15'
    AND list_unique(commit_shas) > 0
GROUP BY ALL

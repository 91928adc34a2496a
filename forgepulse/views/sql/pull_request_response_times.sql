-- uses: described_pull_requests
WITH sizes AS (
    SELECT pull_request_id, sum(cmt_added)::BIGINT AS lines_added, sum(cmt_removed)::BIGINT AS lines_removed,
        count(DISTINCT cmt_filename) AS file_count
    FROM (SELECT pull_request_id, repo_id, unnest(own) AS cmt_commit_hash FROM described_pull_requests)
        JOIN commits USING (repo_id, cmt_commit_hash)
    GROUP BY ALL
)
SELECT pull_request_id, p.repo_id, rg_name, pr_base.label AS base_label, hours_to_close, hours_to_first_response,
    hours_to_last_response, mean_gap_hours, coalesce(times, 0) AS comment_count,
    count(*) FILTER (action = 'assigned') AS assigned_count,
    count(*) FILTER (action = 'review_requested') AS review_requested_count,
    count(*) FILTER (action = 'labeled') AS labeled_count,
    count(*) FILTER (action = 'unlabeled') AS unlabeled_count,
    count(*) FILTER (action = 'subscribed') AS subscribed_count,
    count(*) FILTER (action = 'mentioned') AS mentioned_count,
    count(*) FILTER (action = 'referenced') AS referenced_count,
    count(*) FILTER (action = 'closed') AS closed_count,
    count(*) FILTER (action = 'head_ref_force_pushed') AS head_ref_force_pushed_count,
    count(*) FILTER (action = 'head_ref_deleted') AS head_ref_deleted_count,
    count(*) FILTER (action = 'milestoned') AS milestoned_count,
    count(*) FILTER (action = 'merged') AS merged_count,
    len(own) AS commit_count, lines_added, lines_removed, file_count
FROM described_pull_requests p JOIN repos USING (repo_id)
    LEFT JOIN sizes USING (pull_request_id) LEFT JOIN thread_events USING (pull_request_id)
GROUP BY ALL

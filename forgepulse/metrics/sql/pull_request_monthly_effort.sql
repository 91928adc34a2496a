-- uses: described_pull_requests
WITH discussed AS (
    FROM described_pull_requests SEMI JOIN thread_events USING (pull_request_id) WHERE times > 0
), measured AS (
    SELECT pull_request_id, 'commits' AS measure, len(own) AS value FROM described_pull_requests WHERE len(own) > 0
    UNION ALL
    SELECT pull_request_id, 'comments', times FROM discussed
    UNION ALL
    SELECT pull_request_id, action, count(event_id)
    FROM (
        SELECT pull_request_id, unnest([
            'assigned', 'review_requested', 'labeled', 'unlabeled', 'subscribed', 'mentioned', 'referenced',
            'closed', 'head_ref_force_pushed', 'head_ref_deleted', 'milestoned', 'merged']) AS action
        FROM discussed
    ) LEFT JOIN thread_events USING (pull_request_id, action)
    GROUP BY ALL
)
SELECT repo_id, month, merged_status, measure, count(*) AS pull_requests,
    list_avg([x[2] FOR x IN list(DISTINCT (pr_closed_at, value))]) AS average
FROM described_pull_requests JOIN measured USING (pull_request_id)
WHERE pr_closed_at IS NOT NULL GROUP BY repo_id, month, merged_status, measure

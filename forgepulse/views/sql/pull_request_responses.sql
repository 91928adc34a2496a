SELECT DISTINCT p.pull_request_id, p.repo_id, p.cntrb_id, pr_created_at, pr_closed_at, msg_timestamp,
    m.cntrb_id AS msg_cntrb_id
FROM pull_requests p
    LEFT JOIN messages m ON m.pull_request_id = p.pull_request_id AND msg_kind IN ('pull_request', 'review')

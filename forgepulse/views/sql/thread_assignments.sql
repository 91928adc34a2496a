SELECT 'issue' AS thread_kind, i.issue_id AS thread_id, i.repo_id, i.created_at AS created, closed_at AS closed,
    event_id, e.created_at AS assign_date, action AS assignment_action, cntrb_id AS assignee
FROM issues i LEFT JOIN thread_events e ON e.issue_id = i.issue_id AND action IN ('assigned', 'unassigned')
UNION ALL
SELECT 'pull_request', p.pull_request_id, p.repo_id, pr_created_at, pr_closed_at,
    event_id, created_at, action, e.cntrb_id
FROM pull_requests p
    LEFT JOIN thread_events e ON e.pull_request_id = p.pull_request_id AND action IN ('assigned', 'unassigned')

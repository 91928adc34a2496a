WITH threads AS (
    SELECT 'issue' AS thread_kind, issue_id AS thread_id, repo_id, issue_number AS thread_number, created_at,
        label_names, assignee_ids AS accounts,
        (SELECT list(msg_id ORDER BY msg_timestamp, msg_id) FROM messages WHERE issue_id = i.issue_id) AS ids
    FROM issues i WHERE pull_request IS NULL
    UNION ALL
    SELECT 'pull_request', pull_request_id, repo_id, pr_src_number, pr_created_at,
        label_names, [x.cntrb_id FOR x IN reviews],
        (SELECT list(msg_id ORDER BY msg_timestamp, msg_id) FROM messages WHERE pull_request_id = p.pull_request_id)
    FROM pull_requests p
)
SELECT thread_kind, thread_id, repo_id, thread_number, strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS created_iso,
    coalesce(list_sort(list_distinct(label_names)), []) AS labels,
    coalesce(list_sort(list_distinct(accounts)), []) AS people, coalesce(ids, []) AS message_ids
FROM threads

-- uses: load_issues, load_pull_requests, load_events, load_messages
WITH pages AS (
    SELECT *, payload_id IN (SELECT payload_id FROM good_pages) AS is_good
    FROM payloads WHERE kind IN ('issues', 'pulls', 'events', 'comments')
), newest AS (
    SELECT repo_id, max(fetched_at) AS fetched_at FROM pages WHERE is_good GROUP BY repo_id
), all_messages AS (
    SELECT repo_id FROM load_messages
    UNION ALL
    SELECT repo_id FROM messages
    WHERE platform_id <> 1 OR platform_msg_id NOT IN (SELECT platform_msg_id FROM load_messages)
)
SELECT r.repo_id,
    (SELECT count(*) FROM issues WHERE repo_id = r.repo_id AND pull_request IS NULL)
        + (SELECT count(*) FROM load_issues WHERE repo_id = r.repo_id AND is_new) AS issues,
    (SELECT count(*) FROM load_pull_requests WHERE repo_id = r.repo_id) AS pull_requests,
    (SELECT count(*) FROM thread_events WHERE repo_id = r.repo_id)
        + (SELECT count(*) FROM load_events WHERE repo_id = r.repo_id AND is_new) AS events,
    (SELECT count(*) FROM all_messages WHERE repo_id = r.repo_id) AS messages,
    (SELECT count(*) FROM pages WHERE repo_id = r.repo_id AND NOT is_good) AS bad_pages,
    coalesce(fetched_at, core_last_collected) AS last_collected,
    if(fetched_at IS NULL, core_status, 'Success') AS core_status
FROM repos r LEFT JOIN newest USING (repo_id) WHERE platform_id = 1

-- uses: stream_last_closer
SELECT i.issue_id, i.repo_id, closer_id, list_unique(list_append(list(cntrb_id), closer_id))::BIGINT AS participants
FROM issues i LEFT JOIN stream_last_closer USING (issue_id)
    LEFT JOIN messages m ON m.issue_id = i.issue_id AND msg_kind = 'issue'
WHERE pull_request IS NULL GROUP BY i.issue_id, i.repo_id, closer_id

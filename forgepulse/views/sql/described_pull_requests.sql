SELECT p.*, if(pr_merged_at IS NULL, 'Rejected', 'Merged') AS merged_status,
    date_trunc('month', pr_closed_at)::DATE AS month,
    coalesce(list_filter(list_distinct(commit_shas), lambda sha: sha IS DISTINCT FROM pr_merge_commit_sha), []) AS own,
    times, epoch(pr_closed_at - pr_created_at) / 3600 AS hours_to_close,
    epoch(earliest - pr_created_at) / 3600 AS hours_to_first_response,
    epoch(latest - pr_created_at) / 3600 AS hours_to_last_response,
    epoch(latest - earliest) / 3600 / times AS mean_gap_hours
FROM pull_requests p LEFT JOIN (
    SELECT pull_request_id, min(msg_timestamp) AS earliest, max(msg_timestamp) AS latest,
        count(DISTINCT msg_timestamp) AS times
    FROM messages WHERE msg_kind = 'pull_request' GROUP BY ALL
) USING (pull_request_id)

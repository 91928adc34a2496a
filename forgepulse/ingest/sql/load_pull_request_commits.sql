-- uses: pull_request_items
WITH versions AS (
    SELECT 0 AS turn, repo_id, pr_src_number, unnest(commit_shas) AS sha, NULL::VARCHAR AS message FROM pull_requests
    UNION ALL
    SELECT turn, repo_id, pr_src_number, if(kind = 'lab_commits', item ->> 'id', item ->> 'sha') AS sha,
        replace(if(kind = 'lab_commits', item ->> 'message', item ->> '$.commit.message'), chr(0), '')
    FROM pull_request_items WHERE kind IN ('pull_commits', 'lab_commits')
    QUALIFY row_number() OVER (PARTITION BY payload_id, sha ORDER BY position) = 1
)
SELECT repo_id, pr_src_number, sha, arg_max(message, turn) AS message, min(turn) > 0 AS is_new
FROM versions WHERE sha IS NOT NULL GROUP BY ALL

-- uses: pull_request_items
WITH versions AS (
    SELECT turn, repo_id, pr_src_number, if(kind = 'pull_files', item ->> 'path', item ->> 'old_path') AS file_path,
        regexp_extract(item ->> 'diff', '^@@ -\d+,(\d+) \+\d+,(\d+) @@', ['old', 'new']) AS hunk,
        if(kind = 'pull_files', (item ->> 'additions')::BIGINT, coalesce(try_cast(hunk['new'] AS BIGINT), 0)) AS plus,
        if(kind = 'pull_files', (item ->> 'deletions')::BIGINT, coalesce(try_cast(hunk['old'] AS BIGINT), 0)) AS minus
    FROM pull_request_items WHERE kind IN ('pull_files', 'lab_changes')
    QUALIFY row_number() OVER (PARTITION BY payload_id, file_path ORDER BY position) = 1
)
SELECT repo_id, pr_src_number, file_path, arg_max(plus, turn) AS additions, arg_max(minus, turn) AS deletions
FROM versions WHERE file_path IS NOT NULL GROUP BY ALL

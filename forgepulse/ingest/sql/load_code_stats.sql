-- uses: page_items
SELECT repo_id, fetched_at AS analysis_date, file_path, file_name,
    arg_max(item ->> 'Language', turn) AS programming_language,
    arg_max((item ->> 'Lines')::BIGINT, turn) AS total_lines,
    arg_max((item ->> 'Code')::BIGINT, turn) AS code_lines,
    arg_max((item ->> 'Comment')::BIGINT, turn) AS comment_lines,
    arg_max((item ->> 'Blank')::BIGINT, turn) AS blank_lines,
    arg_max((item ->> 'Complexity')::BIGINT, turn) AS code_complexity
FROM (
    SELECT *, item ->> 'Location' AS file_path, item ->> 'Filename' AS file_name
    FROM page_items WHERE kind = 'code_stats'
    QUALIFY row_number() OVER (PARTITION BY payload_id, file_path, file_name ORDER BY position) = 1
)
WHERE file_path IS NOT NULL AND file_name IS NOT NULL GROUP BY ALL

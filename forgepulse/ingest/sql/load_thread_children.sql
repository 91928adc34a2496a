-- uses: page_items
WITH threads AS (
    SELECT turn, repo_id, if(kind = 'issues', 'issue', 'pull_request') AS thread_kind,
        (item ->> 'id')::BIGINT AS thread_src_id, item
    FROM page_items
    WHERE (item ->> 'id') IS NOT NULL
        AND (kind = 'pulls' OR kind = 'issues' AND (item ->> '$.pull_request.url') IS NULL)
    QUALIFY row_number() OVER (PARTITION BY payload_id, thread_src_id ORDER BY position) = 1
), lists AS (
    SELECT *, 'label' AS child_kind, json_extract(item, '$.labels[*]') AS children FROM threads
    UNION ALL SELECT *, 'assignee', json_extract(item, '$.assignees[*]') FROM threads
    UNION ALL SELECT *, 'reviewer', json_extract(item, '$.requested_reviewers[*]') FROM threads
), versions AS (
    SELECT *, (child ->> 'id')::BIGINT AS child_src_id
    FROM (SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS position FROM lists)
    WHERE child_src_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY turn, thread_src_id, child_kind, child_src_id ORDER BY position) = 1
)
SELECT repo_id, thread_kind, thread_src_id, child_kind, child_src_id,
    arg_max(if(child_kind = 'label', child ->> 'name', child ->> 'login'), turn) AS name,
    arg_max(child ->> 'color', turn) AS color,
    if(child_kind = 'label', NULL,
        printf('01%06x-%02x00-0000-0000-000000000000', child_src_id // 256, child_src_id % 256)) AS cntrb_id
FROM versions GROUP BY repo_id, thread_kind, thread_src_id, child_kind, child_src_id

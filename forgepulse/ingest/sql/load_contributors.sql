-- uses: page_items
WITH mentions AS (
    SELECT turn, 1 AS platform, unnest(list_concat(
        [json_extract(item, '$.user'), json_extract(item, '$.actor')],
        json_extract(item, '$.assignees[*]'), json_extract(item, '$.requested_reviewers[*]'))) AS account
    FROM page_items WHERE kind IN ('issues', 'pulls', 'comments', 'events', 'reviews', 'review_comments')
    UNION ALL
    SELECT turn, 2, json_extract(item, '$.author')
    FROM page_items WHERE kind IN ('lab_issues', 'lab_merge_requests', 'lab_notes')
), versions AS (
    SELECT 0 AS turn, cntrb_id, cntrb_login, cntrb_type, cntrb_canonical FROM contributors
    UNION ALL
    SELECT turn, printf('%02x%06x-%02x00-0000-0000-000000000000', platform, id // 256, id % 256),
        min(coalesce(account ->> 'login', account ->> 'username')), min(account ->> 'type'), NULL
    FROM (SELECT *, (account ->> 'id')::BIGINT AS id FROM mentions)
    WHERE id BETWEEN 0 AND 4294967295 GROUP BY turn, platform, id
)
SELECT cntrb_id, arg_max(COLUMNS(* EXCLUDE (turn, cntrb_id)), turn), min(turn) > 0 AS is_new
FROM versions GROUP BY cntrb_id

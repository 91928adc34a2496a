-- uses: page_items, load_reviews, stored_reviews
WITH versions AS (
    SELECT 0 AS turn, platform_msg_id, repo_id, pr_review_src_id, cntrb_id, msg_text, msg_timestamp,
        NULL::VARCHAR AS file_path, NULL::BIGINT AS line
    FROM messages WHERE platform_id = 1
    UNION ALL
    SELECT turn, (item ->> 'id')::BIGINT AS id, repo_id, (item ->> 'pull_request_review_id')::BIGINT AS review,
        person, replace(nullif(item ->> 'body', ''), chr(0), ''),
        timezone('UTC', (item ->> 'created_at')::TIMESTAMPTZ), item ->> 'path', (item ->> 'line')::BIGINT
    FROM page_items
    WHERE kind = 'review_comments' AND (item ->> 'id') IS NOT NULL
        AND review IN (SELECT pr_review_src_id FROM load_reviews UNION SELECT pr_review_src_id FROM stored_reviews)
    QUALIFY row_number() OVER (PARTITION BY payload_id, id ORDER BY position) = 1
)
SELECT platform_msg_id, arg_max(COLUMNS(* EXCLUDE (turn, platform_msg_id)), turn), min(turn) > 0 AS is_new
FROM versions GROUP BY platform_msg_id HAVING max(turn) > 0

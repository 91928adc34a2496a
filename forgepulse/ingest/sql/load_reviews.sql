-- uses: page_items, load_pull_requests, stored_reviews
WITH versions AS (
    SELECT 0 AS turn, pr_review_src_id, repo_id, pr_src_number, cntrb_id, pr_review_state,
        NULL::VARCHAR AS pr_review_body, pr_review_submitted_at
    FROM stored_reviews
    UNION ALL
    SELECT turn, (item ->> 'id')::BIGINT AS id, repo_id, pr_src_number, person, item ->> 'state',
        replace(nullif(item ->> 'body', ''), chr(0), ''), timezone('UTC', (item ->> 'submitted_at')::TIMESTAMPTZ)
    FROM (SELECT *, try_cast(subject AS BIGINT) AS pr_src_number FROM page_items WHERE kind = 'reviews')
        SEMI JOIN load_pull_requests USING (repo_id, pr_src_number)
    WHERE (item ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, id ORDER BY position) = 1
)
SELECT pr_review_src_id, arg_max(COLUMNS(* EXCLUDE (turn, pr_review_src_id)), turn), min(turn) > 0 AS is_new
FROM versions GROUP BY pr_review_src_id HAVING max(turn) > 0

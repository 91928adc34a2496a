-- uses: address_owners, page_items
WITH unowned AS (
    SELECT cmt_author_raw_email AS email, min(cmt_author_name) AS author_name,
        count(DISTINCT (repo_id, cmt_commit_hash)) AS commits
    FROM commits ANTI JOIN address_owners ON address = cmt_author_raw_email GROUP BY ALL
), latest AS (
    SELECT payload_id FROM good_pages WHERE kind = 'user_search' AND json_type(doc, '$.items') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, payload_id DESC) = 1
), winners AS (
    SELECT subject AS email, item ->> 'login' AS login, try_cast(item ->> 'id' AS BIGINT) AS id,
        printf('01%06x-%02x00-0000-0000-000000000000', id // 256, id % 256) AS cntrb_id
    FROM page_items JOIN latest USING (payload_id)
    WHERE id IS NOT NULL AND login IS NOT NULL AND (item ->> 'score') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY (item ->> 'score')::DOUBLE DESC, position) = 1
)
SELECT unowned.*, if(cntrb_id IS NULL, 'unresolved', 'resolved') AS status, login, cntrb_id,
    cntrb_id NOT IN (SELECT c.cntrb_id FROM contributors c) AS new_contributor
FROM unowned LEFT JOIN winners USING (email)

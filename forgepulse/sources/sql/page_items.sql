-- uses: good_pages
-- `turn` is the page's place in page order; stored rows take turn 0. `person` is the key of the item's user.
SELECT *, printf('%02x%06x-%02x00-0000-0000-000000000000', if(kind LIKE 'lab%', 2, 1), uid // 256, uid % 256) AS person
FROM (
    SELECT *, coalesce(item ->> '$.user.id', item ->> '$.actor.id', item ->> '$.author.id')::BIGINT AS uid
    FROM (
        SELECT payload_id, kind, repo_id, subject, fetched_at, turn,
            unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM (
            SELECT *, row_number() OVER (ORDER BY fetched_at, payload_id) AS turn,
                CASE kind
                    WHEN 'clones' THEN json_extract(doc, '$.clones[*]')
                    WHEN 'scorecard' THEN json_extract(doc, '$.checks[*]')
                    WHEN 'user_search' THEN json_extract(doc, '$.items[*]')
                    WHEN 'code_stats' THEN json_extract(doc, '$[*].Files[*]')
                    ELSE json_extract(doc, '$[*]')
                END AS items
            FROM good_pages
        )
    )
    WHERE json_type(item) <> 'NULL'
)

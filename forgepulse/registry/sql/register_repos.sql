-- uses: csv_records
WITH urls AS (
    SELECT url, regexp_extract(bare, '^https?://([^/]+)/(.+)/([^/]+)$', ['host', 'owner', 'name']) AS address
    FROM (
        SELECT url, regexp_replace(regexp_replace(url, '/$', ''), '\.git$', '') AS bare
        FROM (SELECT unnest(cells) AS url FROM csv_records UNION SELECT repo_git FROM repos)
    )
    WHERE regexp_full_match(bare, 'https?://(hub\.example/[\w-]+/[\w.-]+|lab\.example/[\w/-]+/[\w-]+)')
), layouts AS (
    SELECT payload_id, list_transform(head, lambda cell: lower(cell)) AS names,
        list_has_all(names, ['repo_url', 'repo_group_id']) AS has_header,
        CASE
            WHEN has_header THEN [list_position(names, 'repo_url'), list_position(names, 'repo_group_id')]
            WHEN len(head) = 2 AND least(url_1, group_2) >= 0.8 THEN [1, 2]
            WHEN len(head) = 2 AND least(url_2, group_1) >= 0.8 THEN [2, 1]
        END AS layout
    FROM (
        SELECT payload_id, arg_min(cells, record_no) AS head,
            count(a.url) / count(*) AS url_1, count(b.url) / count(*) AS url_2,
            count(*) FILTER (cells[1] SIMILAR TO '0*[1-9]\d*') / count(*) AS group_1,
            count(*) FILTER (cells[2] SIMILAR TO '0*[1-9]\d*') / count(*) AS group_2
        FROM csv_records LEFT JOIN urls a ON a.url = cells[1] LEFT JOIN urls b ON b.url = cells[2]
        WHERE kind = 'repo_csv' AND record_no <= 10 GROUP BY payload_id
    )
), records AS (
    SELECT payload_id, line_no, address, CASE
        WHEN address IS NULL THEN 'bad_url'
        WHEN NOT EXISTS (FROM repos WHERE repo_group_id::VARCHAR = ltrim(cells[layout[2]], '0')) THEN 'bad_group'
        WHEN address IN (SELECT u.address FROM repos JOIN urls u ON u.url = repo_git) THEN 'known'
    END AS verdict
    FROM csv_records JOIN layouts USING (payload_id) LEFT JOIN urls ON url = cells[layout[1]]
    WHERE layout IS NOT NULL AND len(cells) = 2 AND NOT (has_header AND record_no = 1)
)
SELECT payload_id, line_no, address.owner AS owner, address.name AS name, coalesce(verdict,
    if(row_number() OVER (PARTITION BY address, verdict ORDER BY payload_id, line_no) = 1, 'added', 'known')) AS outcome
FROM records

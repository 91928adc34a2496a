SELECT payload_id, kind, line_no, row_number() OVER (PARTITION BY payload_id ORDER BY line_no) AS record_no,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
        lambda cell: trim(if(cell LIKE '"%', replace(regexp_replace(cell, '^"(.*)"', '\1'), '""', '"'), cell))
    ) AS cells
FROM (
    SELECT payload_id, kind, rtrim(unnest(lines), chr(13)) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(body, chr(10)) AS lines FROM payloads WHERE kind IN ('repo_csv', 'group_csv'))
)
WHERE line <> ''

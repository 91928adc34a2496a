-- uses: csv_records
WITH layouts AS (
    SELECT payload_id, list_transform(head, lambda cell: lower(cell)) AS names,
        list_has_all(names, ['repo_group_id', 'repo_group_name']) AS has_header,
        CASE
            WHEN has_header THEN [list_position(names, 'repo_group_id'), list_position(names, 'repo_group_name')]
            WHEN len(head) = 2 AND id_1 >= 0.8 THEN if(name_2 >= 0.8, [1, 2], NULL)
            WHEN len(head) = 2 AND id_2 >= 0.8 THEN if(name_1 >= 0.8, [2, 1], NULL)
        END AS layout
    FROM (
        SELECT payload_id, arg_min(cells, record_no) AS head,
            count(*) FILTER (cells[1] <> '') / count(*) AS name_1,
            count(*) FILTER (cells[2] <> '') / count(*) AS name_2,
            count(*) FILTER (cells[1] SIMILAR TO '0*[1-9]\d*') / count(*) AS id_1,
            count(*) FILTER (cells[2] SIMILAR TO '0*[1-9]\d*') / count(*) AS id_2
        FROM csv_records WHERE kind = 'group_csv' AND record_no <= 10 GROUP BY payload_id
    )
), records AS (
    SELECT payload_id, line_no,
        if(cells[layout[1]] SIMILAR TO '0*[1-9]\d*', try_cast(cells[layout[1]] AS BIGINT), NULL) AS repo_group_id,
        cells[layout[2]] AS rg_name
    FROM csv_records JOIN layouts USING (payload_id)
    WHERE layout IS NOT NULL AND len(cells) = 2 AND NOT (has_header AND record_no = 1)
)
SELECT *, CASE
    WHEN repo_group_id IS NULL THEN 'bad_id'
    WHEN repo_group_id IN (SELECT r.repo_group_id FROM repos r)
        OR row_number() OVER (PARTITION BY repo_group_id ORDER BY payload_id, line_no) > 1 THEN 'known'
    ELSE 'added'
END AS outcome
FROM records

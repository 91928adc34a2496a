-- uses: all_aliases
SELECT alias_email AS address, min(canonical_email) AS canonical,
    min(canonical_email) FILTER (coalesce(cntrb_last_modified < TIMESTAMP '2024-12-01', true)) AS earlier_canonical
FROM all_aliases WHERE cntrb_active = 1 GROUP BY ALL

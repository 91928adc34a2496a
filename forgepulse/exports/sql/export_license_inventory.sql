-- uses: latest_scan
SELECT repo_id, file_path, list_sort(list_distinct([x.short_name FOR x IN pooled IF x.is_official])) AS official,
    list_sort(list_distinct([x.short_name FOR x IN pooled IF NOT x.is_official])) AS unofficial
FROM (
    SELECT repo_id, file_path, flatten(list(licenses)) AS pooled
    FROM latest_scan WHERE licenses IS NOT NULL GROUP BY ALL
)

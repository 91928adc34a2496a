-- uses: latest_scan
SELECT repo_id, count(*) AS total_files, count(*) FILTER (list_count(names) > 0) AS licensed_files,
    round(1000 * licensed_files / total_files) / 1000 AS coverage,
    list_unique(flatten(list(names)))::BIGINT AS license_count, licensed_files < total_files AS has_unlicensed
FROM (SELECT repo_id, [x.short_name FOR x IN licenses] AS names FROM latest_scan WHERE licenses IS NOT NULL)
GROUP BY repo_id

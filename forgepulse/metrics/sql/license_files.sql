-- uses: latest_scan
SELECT DISTINCT repo_id, if(is_official, short_name, 'No Assertion') AS license, file_path
FROM (SELECT repo_id, file_path, unnest(licenses, recursive := true) FROM latest_scan)
WHERE short_name IS NOT NULL AND is_official IS NOT NULL

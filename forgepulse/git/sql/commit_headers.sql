-- uses: canonical_addresses
WITH headers AS (
    SELECT DISTINCT repo_id, commit_hash, unnest(['author', 'committer']) AS role,
        split_part(log_text, chr(10) || 'EndPatch', 1) AS header
    FROM git_log WHERE log_text IS NOT NULL
), fields AS (
    SELECT *, regexp_extract(header, '(?m)^' || role || '_name: (.*)', 1) AS first,
        regexp_extract(header, '(?m)^' || role || '_email: (.*)', 1) AS second,
        trim(regexp_extract(header, '(?m)^' || role || '_date:(.*)', 1)) AS date
    FROM headers
), repaired AS (
    SELECT *, contains(first, '@') AND NOT contains(second, '@') AS swapped,
        regexp_extract(if(swapped, first, second), '^[^@]*(@[^@]*)?') AS raw_email,
        if(date[20] = ' ', try_strptime(left(date, 19), '%Y-%m-%d %H:%M:%S'), NULL) AS written,
        if(date[21:] SIMILAR TO '[+-](0\d|1[0-5])[0-5]\d', date[21:], NULL) AS zone
    FROM fields
)
SELECT repo_id, commit_hash, role, if(swapped, second, first) AS name, raw_email,
    coalesce(canonical, raw_email) AS email, written::DATE AS local_day,
    coalesce(written - to_minutes(coalesce((zone[1] || '1')::INT * (60 * zone[2:3]::INT + zone[4:5]::INT), 0)),
        TIMESTAMP '1970-01-01 05:00:15') AS commit_time,
    written IS NOT NULL AND zone IS NULL AS zone_repaired
FROM repaired LEFT JOIN canonical_addresses ON address = raw_email

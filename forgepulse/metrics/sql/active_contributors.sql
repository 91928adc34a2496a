-- The exact numbers that approx_active_contributors estimates.
SELECT repo_group_id, grain, if(grain = 'all', '1970-01-01', date_trunc(grain, time))::DATE AS period_start,
    count(*) AS actions, count(DISTINCT cntrb_id) AS contributors
FROM (
    SELECT *, unnest(['month', 'year', 'all']) AS grain
    FROM (
        SELECT repo_id, cntrb_id, msg_timestamp AS time FROM messages
        UNION ALL SELECT repo_id, cntrb_id, created_at FROM thread_events
    )
) JOIN repos USING (repo_id)
WHERE cntrb_id IS NOT NULL GROUP BY ALL

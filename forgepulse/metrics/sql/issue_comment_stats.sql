SELECT repo_id, date_trunc('week', day)::DATE AS week_start, sum(n)::BIGINT AS comments, sum(n) / 7 AS mean,
    avg(n) AS daily_average, stddev_samp(n) AS daily_stddev
FROM (
    SELECT i.repo_id, msg_timestamp::DATE AS day, count(*) AS n FROM messages JOIN issues i USING (issue_id)
    WHERE msg_kind = 'issue' AND pull_request IS NULL GROUP BY ALL
)
GROUP BY ALL

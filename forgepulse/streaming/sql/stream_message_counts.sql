SELECT repo_id, window_days, msg_timestamp::DATE - back::INT AS window_start, count(*) AS messages,
    count(*) FILTER (msg_kind = 'issue') AS issue_comments
FROM (SELECT *, unnest(range(window_days)) AS back FROM (SELECT *, unnest([1, 7]) AS window_days FROM messages))
GROUP BY ALL

SELECT repo_id, grain, date_trunc(grain, msg_timestamp)::DATE AS period_start,
    count(*) FILTER (msg_kind = 'issue') AS issue_comments,
    count(*) FILTER (msg_kind = 'pull_request') AS pull_request_comments,
    count(*) FILTER (msg_kind = 'review') AS review_comments,
    count(*) FILTER (msg_kind = 'commit') AS commit_comments, count(*) AS messages
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM messages) GROUP BY ALL

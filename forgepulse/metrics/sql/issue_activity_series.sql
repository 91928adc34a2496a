WITH real AS (
    FROM issues WHERE pull_request IS NULL
), issue_events AS (
    SELECT i.repo_id, cntrb_id, action, e.created_at FROM thread_events e JOIN real i USING (issue_id)
), facts AS (
    SELECT repo_id, created_at AS time, 'opened' AS fact, issue_state FROM real
    UNION ALL SELECT repo_id, closed_at, 'closed', NULL FROM real WHERE closed_at IS NOT NULL
    UNION ALL SELECT repo_id, created_at, 'event', NULL FROM issue_events
    UNION ALL SELECT repo_id, min(created_at), 'opener', NULL FROM real
        WHERE reporter_id IS NOT NULL GROUP BY repo_id, reporter_id
    UNION ALL SELECT repo_id, min(created_at), 'closer', NULL FROM issue_events
        WHERE cntrb_id IS NOT NULL AND action = 'closed' GROUP BY repo_id, cntrb_id
)
SELECT repo_id, grain, date_trunc(grain, time)::DATE AS period_start, count(*) FILTER (fact = 'opened') AS opened,
    count(*) FILTER (issue_state = 'open') AS still_open, count(*) FILTER (issue_state = 'closed') AS since_closed,
    count(*) FILTER (fact = 'closed') AS closed, count(*) FILTER (fact = 'event') AS events,
    count(*) FILTER (fact = 'opener') AS first_time_openers, count(*) FILTER (fact = 'closer') AS first_time_closers
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM facts) GROUP BY ALL

WITH facts AS (
    SELECT repo_id, pr_src_state, unnest(['opened', 'merged', 'closed']) AS fact,
        unnest([pr_created_at, pr_merged_at, if(pr_merged_at IS NULL, pr_closed_at, NULL)]) AS time
    FROM pull_requests
)
SELECT repo_id, grain, date_trunc(grain, time)::DATE AS period_start, count(*) FILTER (fact = 'opened') AS opened,
    count(*) FILTER (fact = 'merged') AS accepted, count(*) FILTER (fact = 'closed') AS closed_unmerged,
    count(*) FILTER (fact = 'closed' AND pr_src_state = 'closed') AS declined
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM facts) WHERE time IS NOT NULL GROUP BY ALL

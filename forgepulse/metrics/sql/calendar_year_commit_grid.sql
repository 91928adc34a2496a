-- uses: repo_commit_summaries
WITH totals AS (
    SELECT repo_id, grain, period, coalesce(sum(COLUMNS(['added', 'removed', 'whitespace', 'patches'])), 0)::BIGINT
    FROM (
        SELECT repo_id, 'month' AS grain, unnest(range(1, 13))::INT AS period FROM repos
        UNION ALL SELECT repo_id, 'week', unnest(range(1, 54))::INT FROM repos
        UNION ALL SELECT repo_id, 'year', 0 FROM repos
    ) LEFT JOIN (FROM repo_commit_summaries WHERE year = 2024) USING (repo_id, grain, period)
    GROUP BY repo_id, grain, period
)
SELECT * EXCLUDE (patches), added - removed - whitespace AS net, patches AS commits,
    sum(patches) FILTER (grain = 'year') OVER (PARTITION BY repo_id) / 52 AS average_weekly_commits
FROM totals QUALIFY grain <> 'year'

-- uses: repo_commit_summaries
WITH leaders AS (
    SELECT repo_id, year, row_number() OVER ranked AS position, email, commits,
        sum(commits) OVER (PARTITION BY repo_id, year) AS total
    FROM (
        SELECT repo_id, year, email, sum(patches)::BIGINT AS commits
        FROM repo_commit_summaries WHERE grain = 'year' GROUP BY ALL
    )
    WINDOW ranked AS (PARTITION BY repo_id, year ORDER BY commits DESC, email)
    QUALIFY position = 1 OR sum(commits) OVER ranked - commits < round(0.8 * total)
)
SELECT * EXCLUDE (total) FROM leaders
UNION ALL
SELECT repo_id, year, max(position) + 1, 'other_contributors', (max(total) - sum(commits))::BIGINT
FROM leaders GROUP BY repo_id, year

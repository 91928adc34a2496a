-- uses: linked_commits
SELECT repo_id, grain, date_trunc(grain, author_day)::DATE AS period_start, count(DISTINCT cmt_commit_hash) AS commits,
    sum(cmt_added)::BIGINT AS added, sum(cmt_removed)::BIGINT AS removed,
    count(DISTINCT (cmt_author_name, author_email)) AS committers,
    count(DISTINCT author_email) FILTER (author_day = debut) AS new_authors
FROM (
    SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain
    FROM (SELECT *, min(author_day) OVER (PARTITION BY repo_id, author_email) AS debut FROM linked_commits)
)
WHERE author_day IS NOT NULL GROUP BY ALL

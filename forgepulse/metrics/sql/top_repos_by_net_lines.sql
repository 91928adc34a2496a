-- uses: repo_commit_summaries
SELECT timeframe, repo_group_id,
    row_number() OVER (PARTITION BY timeframe, repo_group_id ORDER BY net DESC, repo_id)::INT AS position,
    repo_id, net, commits
FROM (
    SELECT timeframe, repo_group_id, repo_id, sum(added - removed - whitespace)::BIGINT AS net,
        sum(patches)::BIGINT AS commits
    FROM (SELECT *, unnest(['all', 'new']) AS timeframe FROM repo_commit_summaries) JOIN repos USING (repo_id)
    WHERE grain = 'year' AND (timeframe = 'all' OR year = 2024 AND year(repo_added) = 2024) GROUP BY ALL
)
QUALIFY position <= 10

-- uses: repo_commit_summaries
SELECT repo_id, year, sum(added - removed - whitespace)::BIGINT AS net, sum(patches)::BIGINT AS commits
FROM repo_commit_summaries WHERE grain = 'month' GROUP BY ALL

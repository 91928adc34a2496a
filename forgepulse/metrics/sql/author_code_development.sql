-- uses: repo_commit_summaries
SELECT repo_id, email, sum(patches)::BIGINT AS commits, sum(added)::BIGINT AS lines_added,
    sum(added - removed - whitespace)::BIGINT AS net
FROM repo_commit_summaries WHERE grain = 'year' GROUP BY ALL

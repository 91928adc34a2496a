-- uses: repo_commit_summaries
SELECT year, affiliation, repo_group_id, sum(s.added)::BIGINT AS added,
    sum(s.added - removed - whitespace)::BIGINT AS net, count(DISTINCT email) AS emails
FROM repo_commit_summaries s JOIN repos USING (repo_id) WHERE grain = 'year' GROUP BY ALL

-- uses: linked_commits, affiliate_commits
SELECT repo_id, author_affiliation AS affiliation, date_trunc('month', author_day)::DATE AS month,
    count(*) AS file_rows, sum(cmt_added)::BIGINT AS added, sum(cmt_removed)::BIGINT AS removed
FROM linked_commits JOIN affiliate_commits USING (cmt_id) WHERE author_day IS NOT NULL GROUP BY ALL

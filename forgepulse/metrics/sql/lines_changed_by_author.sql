-- uses: linked_commits, affiliate_commits
SELECT repo_id, date_trunc('week', author_day)::DATE AS week_start, a.author_email AS email,
    author_affiliation AS affiliation, sum(cmt_added)::BIGINT AS additions, sum(cmt_removed)::BIGINT AS deletions,
    sum(cmt_whitespace)::BIGINT AS whitespace
FROM linked_commits JOIN affiliate_commits a USING (cmt_id) WHERE author_day IS NOT NULL GROUP BY ALL

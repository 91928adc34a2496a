-- uses: linked_commits
SELECT repo_id, committer_day AS day, count(*) AS commit_rows, count(DISTINCT cmt_commit_hash) AS commits,
    count(DISTINCT cmt_committer_raw_email) AS committers
FROM linked_commits WHERE committer_day IS NOT NULL GROUP BY ALL

-- uses: reported_commits
SELECT grain, repo_group_id, email, affiliation, year, period, sum(cmt_added)::BIGINT AS added,
    sum(cmt_removed)::BIGINT AS removed, sum(cmt_whitespace)::BIGINT AS whitespace,
    count(DISTINCT cmt_filename) AS files, count(DISTINCT cmt_commit_hash) AS patches
FROM reported_commits WHERE repo_group_id IN (SELECT repo_group_id FROM repos WHERE rg_recache = 1) GROUP BY ALL

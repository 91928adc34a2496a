-- uses: repo_directory
SELECT lower(regexp_extract(repo_git, '^https?://hub\.example/([\w-]+)//?[^/]+/?$', 1)) AS organisation,
    count(*) AS repos, count(DISTINCT repo_group_id) AS repo_groups,
    coalesce(sum(commits_all_time), 0)::BIGINT AS commits, coalesce(sum(issues_all_time), 0)::BIGINT AS issues,
    coalesce(sum(pull_requests_all_time), 0)::BIGINT AS pull_requests
FROM repos JOIN repo_directory USING (repo_id) WHERE organisation <> '' GROUP BY ALL

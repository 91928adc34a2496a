SELECT repo_id, repo_name, rg_name, primary_language,
    if(contains(repo_git, '//'), substr(repo_git, instr(repo_git, '//') + 2), repo_git) AS url,
    base64(encode(url)) AS base64_url,
    (SELECT nullif(count(DISTINCT cmt_commit_hash), 0) FROM commits WHERE repo_id = r.repo_id) AS commits_all_time,
    (SELECT nullif(count(*), 0) FROM issues WHERE repo_id = r.repo_id AND pull_request IS NULL) AS issues_all_time,
    (SELECT nullif(count(*), 0) FROM pull_requests WHERE repo_id = r.repo_id) AS pull_requests_all_time,
    count(*) OVER (PARTITION BY repo_group_id) AS group_repos
FROM repos r

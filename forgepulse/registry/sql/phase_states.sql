SELECT repo_id, repo_added, 'core' AS phase, 40 AS places, 15 AS pause, core_status AS status,
    core_last_collected AS collected, issue_pr_sum AS size FROM repos
UNION ALL
SELECT repo_id, repo_added, 'secondary', 60, 10, secondary_status, secondary_last_collected, issue_pr_sum FROM repos
UNION ALL
SELECT repo_id, repo_added, 'git', 30, 10, git_status, git_last_collected, commit_sum FROM repos
UNION ALL
SELECT repo_id, repo_added, 'ml', 5, 40, ml_status, ml_last_collected, issue_pr_sum FROM repos

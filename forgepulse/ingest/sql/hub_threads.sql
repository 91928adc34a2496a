-- uses: load_issues, load_pull_requests
SELECT repo_id, 'issue' AS thread_kind, issue_number AS thread_number FROM load_issues
UNION SELECT repo_id, 'pull_request', pr_src_number FROM load_pull_requests

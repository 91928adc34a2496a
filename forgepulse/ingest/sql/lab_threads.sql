-- uses: load_lab_threads
SELECT repo_id, thread_kind, thread_number FROM load_lab_threads
UNION SELECT repo_id, 'issue', issue_number FROM issues
UNION SELECT repo_id, 'pull_request', pr_src_number FROM pull_requests

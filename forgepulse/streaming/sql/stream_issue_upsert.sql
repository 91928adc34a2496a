-- uses: load_issues
SELECT * EXCLUDE (issue_body, comment_count, is_new) FROM load_issues

-- uses: linked_commits
SELECT cmt_id, repo_id, cntrb_id, author_email FROM linked_commits

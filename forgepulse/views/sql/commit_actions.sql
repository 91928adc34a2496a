-- uses: linked_commits
SELECT repo_id, cntrb_id, 'commit' AS action, author_day::TIMESTAMP AS created_at FROM linked_commits
UNION ALL
SELECT c.repo_id, cntrb_id, 'commit_comment', msg_timestamp
FROM messages JOIN commits c USING (cmt_id) WHERE msg_kind = 'commit'

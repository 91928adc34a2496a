-- uses: contributor_actions
SELECT cntrb_id, login, repo_id, count(*) AS actions, strftime(max(created_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS newest_iso
FROM contributor_actions WHERE cntrb_id IS NOT NULL GROUP BY ALL

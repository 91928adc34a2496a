-- uses: load_contributor_activity
SELECT repo_git, count(*) AS contributions, count(DISTINCT cntrb_id) AS contributors, max(created_at) AS newest_event,
    row_number() OVER (ORDER BY count(*) DESC, repo_git) AS position
FROM load_contributor_activity GROUP BY repo_git

-- uses: linked_commits
WITH ends AS (
    SELECT repo_id, first(i ORDER BY last_updated, repo_info_id) AS a, last(i ORDER BY last_updated, repo_info_id) AS z
    FROM repo_info i WHERE last_updated >= TIMESTAMP '2024-01-01' GROUP BY repo_id
), in_year AS (
    FROM linked_commits WHERE year(committer_day) = 2024
)
SELECT r.repo_id, z.watchers_count - a.watchers_count AS watchers_change,
    z.stars_count - a.stars_count AS stars_change, z.fork_count - a.fork_count AS forks_change,
    (SELECT count(DISTINCT pull_request_id) FROM thread_events
        WHERE repo_id = r.repo_id AND action = 'merged' AND year(created_at) = 2024) AS merged,
    (SELECT count(*) FROM in_year WHERE repo_id = r.repo_id) AS commit_rows,
    (SELECT count(DISTINCT cmt_author_name) FROM in_year WHERE repo_id = r.repo_id) AS authors
FROM repos r LEFT JOIN ends USING (repo_id)

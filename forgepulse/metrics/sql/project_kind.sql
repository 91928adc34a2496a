-- uses: contributor_actions, latest_snapshots
SELECT *, CASE
    WHEN contributors = 0 OR stars IS NULL THEN 'unknown'
    WHEN contributors > 75 AND stars < 2 * contributors THEN 'club'
    WHEN contributors > 75 AND stars > greatest(2 * contributors, 1000) THEN 'federation'
    WHEN contributors < 6 AND stars > 100 THEN 'stadium'
    WHEN contributors < 6 AND stars < 100 THEN 'toy'
    ELSE 'contribMid'
END AS kind
FROM (
    SELECT r.repo_id,
        (SELECT count(*) FROM contributor_actions WHERE repo_id = r.repo_id AND action_rank = 1) AS contributors,
        stars_count AS stars
    FROM repos r LEFT JOIN latest_snapshots USING (repo_id)
)

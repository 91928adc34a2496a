-- uses: first_contributions
SELECT a.repo_id, date_trunc('quarter', a.created_at)::DATE AS quarter, a.action AS first_action,
    count(*) AS new_contributors, count(b.action) AS returning_contributors,
    count(*) - count(b.action) AS drive_by_contributors
FROM first_contributions a LEFT JOIN first_contributions b
    ON b.repo_id = a.repo_id AND b.cntrb_id = a.cntrb_id AND b.action_rank = 4
    AND b.created_at <= a.created_at + INTERVAL 365 DAY
WHERE a.action_rank = 1 GROUP BY ALL

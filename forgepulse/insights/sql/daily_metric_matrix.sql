-- uses: linked_commits, new_contributor_series
WITH facts AS (
    FROM (
        SELECT repo_id, created_at::DATE AS day, 1 AS issues_new FROM issues WHERE pull_request IS NULL
        UNION ALL BY NAME SELECT repo_id, pr_created_at::DATE AS day, 1 AS pull_requests_new FROM pull_requests
        UNION ALL BY NAME SELECT repo_id, committer_day AS day, count(DISTINCT cmt_commit_hash) AS commits
            FROM linked_commits GROUP BY ALL
        UNION ALL BY NAME SELECT repo_id, author_day AS day, sum(cmt_added) AS lines_added
            FROM linked_commits GROUP BY ALL HAVING lines_added <> 0
        UNION ALL BY NAME FROM new_contributor_series
    ) WHERE day BETWEEN DATE '2022-04-07' AND DATE '2024-12-31'
), calendar AS (
    SELECT repo_id, DATE '2022-04-07' + unnest(range(1000))::INT AS day FROM repos SEMI JOIN facts USING (repo_id)
)
SELECT repo_id, day, coalesce(sum(COLUMNS(* EXCLUDE (repo_id, day))), 0)::BIGINT
FROM calendar LEFT JOIN facts USING (repo_id, day) GROUP BY repo_id, day

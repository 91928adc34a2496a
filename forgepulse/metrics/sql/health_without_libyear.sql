-- uses: project_kind, issue_health, pull_request_review_summary, license_coverage, code_size_and_labor, top_committers
-- The health overview but for its last column, which needs manifests that SQL cannot read.
SELECT repo_id, repo_group_id, kind, backlog, throughput, avg_days_to_merge, coverage AS license_coverage, code_lines,
    key_authors
FROM repos JOIN project_kind USING (repo_id)
    LEFT JOIN issue_health USING (repo_id)
    LEFT JOIN pull_request_review_summary USING (repo_id)
    LEFT JOIN license_coverage USING (repo_id)
    LEFT JOIN (FROM code_size_and_labor WHERE level = 'repo') USING (repo_id)
    LEFT JOIN (SELECT repo_id, max(position) - 1 AS key_authors FROM top_committers WHERE year = 2024 GROUP BY ALL)
        USING (repo_id)

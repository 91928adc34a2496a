-- uses: latest_snapshots, repo_directory
WITH known AS (
    FROM repos JOIN latest_snapshots USING (repo_id) JOIN repo_directory USING (repo_id) WHERE platform_id = 1
), entities AS (
    SELECT repo_id, 'issues' AS entity, data_collection_date AS snapshot_at, issues_count AS declared,
        coalesce(issues_all_time, 0) AS collected, core_status AS status FROM known
    UNION ALL
    SELECT repo_id, 'pull_requests', data_collection_date, pull_request_count,
        coalesce(pull_requests_all_time, 0), core_status FROM known
    UNION ALL
    SELECT repo_id, 'commits', data_collection_date, commit_count, coalesce(commits_all_time, 0), git_status FROM known
)
SELECT * EXCLUDE (status), if(declared >= 0, declared - collected, NULL) AS missing,
    if(declared >= 0, (collected + 1) / (declared + 1), NULL) AS ratio, status AS phase_status
FROM entities

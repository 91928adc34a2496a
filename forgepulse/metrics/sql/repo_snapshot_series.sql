SELECT repo_id, data_collection_date, stars_count, fork_count, watchers_count, commit_count, default_branch, license,
    code_of_conduct_file, data_collection_date = max(data_collection_date) OVER (PARTITION BY repo_id) AS is_latest
FROM repo_info QUALIFY repo_info_id = max(repo_info_id) OVER (PARTITION BY repo_id, data_collection_date)

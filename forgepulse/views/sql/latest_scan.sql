FROM repo_files
QUALIFY data_collection_date > max(data_collection_date) OVER (PARTITION BY repo_id) - INTERVAL 5 MINUTE

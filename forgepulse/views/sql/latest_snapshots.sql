FROM repo_info
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY data_collection_date DESC, repo_info_id DESC) = 1

SELECT pull_request_id, repo_id, pr_src_number, unnest(reviews, recursive := true) FROM pull_requests

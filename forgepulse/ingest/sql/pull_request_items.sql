-- uses: page_items, hub_threads, lab_threads
SELECT i.*, thread_number AS pr_src_number
FROM page_items i JOIN (FROM hub_threads UNION FROM lab_threads) t
    ON t.repo_id = i.repo_id AND thread_kind = 'pull_request' AND thread_number = try_cast(subject AS BIGINT)

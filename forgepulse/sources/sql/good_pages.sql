SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM payloads)
WHERE status = 200
    AND json_type(doc)
        = if(kind IN ('repo_info', 'clones', 'scorecard', 'user_search', 'pypi', 'npm'), 'OBJECT', 'ARRAY')
    AND (repo_id IS NOT NULL OR kind IN ('user_events', 'user_search', 'pypi', 'npm'))
    AND (subject IS NOT NULL OR kind NOT IN (
        'reviews', 'pull_commits', 'pull_files', 'lab_commits', 'lab_changes',
        'user_events', 'user_search', 'pypi', 'npm'))

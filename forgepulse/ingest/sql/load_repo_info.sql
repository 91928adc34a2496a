-- uses: good_pages
SELECT payload_id, repo_id, fetched_at AS data_collection_date,
    timezone('UTC', (doc ->> 'updatedAt')::TIMESTAMPTZ) AS last_updated,
    (doc ->> 'forkCount')::BIGINT AS fork_count,
    (doc ->> '$.stargazers.totalCount')::BIGINT AS stars_count,
    (doc ->> '$.watchers.totalCount')::BIGINT AS watchers_count,
    (doc ->> '$.issue_count.totalCount')::BIGINT AS issues_count,
    (doc ->> '$.pr_count.totalCount')::BIGINT AS pull_request_count,
    (doc ->> '$.pr_merged.totalCount')::BIGINT AS pull_requests_merged,
    (doc ->> '$.defaultBranchRef.target.history.totalCount')::BIGINT AS commit_count,
    doc ->> '$.licenseInfo.name' AS license, doc ->> '$.parent.nameWithOwner' AS forked_from,
    (doc ->> 'isArchived')::BOOLEAN AS is_archived,
    row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC, payload_id DESC) = 1
        AND NOT EXISTS (FROM repo_info s WHERE s.repo_id = p.repo_id AND s.data_collection_date > p.fetched_at)
        AS is_latest
FROM good_pages p WHERE kind = 'repo_info'
    AND coalesce(doc ->> 'updatedAt', doc ->> 'forkCount', doc ->> 'isArchived', doc ->> 'parent',
        doc ->> 'licenseInfo', doc ->> 'defaultBranchRef', doc ->> 'stargazers', doc ->> 'watchers',
        doc ->> 'issue_count', doc ->> 'pr_count', doc ->> 'pr_merged') IS NOT NULL

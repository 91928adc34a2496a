-- uses: good_pages
SELECT repo_id, fetched_at AS collected_at, (doc ->> '$[0].id')::BIGINT AS badge_id,
    doc ->> '$[0].name' AS repo_name, doc ->> '$[0].repo_url' AS repo_url, doc ->> '$[0].badge_level' AS badge_level,
    (doc ->> '$[0].tiered_percentage')::BIGINT AS tiered_percentage,
    doc ->> '$[0].achieve_passing_status' AS achieve_passing_status,
    doc ->> '$[0].achieve_silver_status' AS achieve_silver_status,
    count(*) OVER (PARTITION BY repo_id) AS documents
FROM good_pages WHERE kind = 'badge' AND json_array_length(doc) > 0
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC, payload_id DESC) = 1

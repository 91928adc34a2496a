-- uses: canonical_addresses, address_owners
SELECT commits.*, cntrb_id, coalesce(canonical, cmt_author_raw_email) AS author_email,
    try_strptime(regexp_extract(cmt_author_date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS author_day,
    try_strptime(regexp_extract(cmt_committer_date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS committer_day
FROM commits
    LEFT JOIN address_owners o ON o.address = cmt_author_raw_email
    LEFT JOIN canonical_addresses c ON c.address = cmt_author_raw_email

-- uses: canonical_addresses
-- Per commit row, role and state of the aliases: 'new' for all of them, 'old' for those known earlier.
WITH rules AS (
    FROM email_rules WHERE rule_kind = 'affiliation' AND is_active = 1
), people AS (
    SELECT cmt_id, role, raw, try_strptime(regexp_extract(date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS day,
        unnest(['new', 'old']) AS state, coalesce(unnest([canonical, earlier_canonical]), raw) AS email
    FROM (
        SELECT cmt_id, 'author' AS role, cmt_author_raw_email AS raw, cmt_author_date AS date FROM commits
        UNION ALL SELECT cmt_id, 'committer', cmt_committer_raw_email, cmt_committer_date FROM commits
    ) LEFT JOIN canonical_addresses ON address = raw
), levels AS (
    SELECT *, CASE
        WHEN email IN (SELECT match_text FROM rules) THEN email
        WHEN domain IN (SELECT match_text FROM rules) THEN domain
        WHEN tail IN (SELECT match_text FROM rules) THEN tail
    END AS level
    FROM (
        SELECT *, if(contains(email, '@'), substr(email, instr(email, '@') + 1), NULL) AS domain,
            regexp_extract(domain, '([^.]*\.)?[^.]*$') AS tail
        FROM people
    )
)
SELECT cmt_id, role, state, raw, email, coalesce(affiliation,
    if(level IS NULL AND domain LIKE '%.edu' AND day >= DATE '1970-01-01', '(Academic)', '(Unknown)')) AS affiliation
FROM levels LEFT JOIN rules r ON match_text = level AND start_date <= day AND r.affiliation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cmt_id, role, state ORDER BY start_date DESC, r.affiliation) = 1

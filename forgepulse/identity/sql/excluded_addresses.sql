-- uses: linked_commits, canonical_addresses
WITH work AS (
    SELECT repo_group_id, coalesce(canonical, cmt_author_raw_email) AS email, count(*) AS file_rows,
        count(DISTINCT (repo_id, cmt_commit_hash)) AS commits, sum(cmt_added)::BIGINT AS added
    FROM linked_commits JOIN repos USING (repo_id) LEFT JOIN canonical_addresses ON address = cmt_author_raw_email
    WHERE committer_day IS NOT NULL GROUP BY ALL
)
SELECT work.repo_group_id, email, rule_id, rule_kind, match_text, file_rows, commits, added
FROM work JOIN email_rules rules ON rules.repo_group_id IN (0, work.repo_group_id) AND (
    rule_kind = 'exclude_email' AND email = match_text OR rule_kind = 'exclude_domain' AND ends_with(email, match_text))

-- uses: linked_commits, affiliate_commits
SELECT c.*, r.repo_group_id, a.author_email AS email, author_affiliation AS affiliation,
    year(committer_day)::INT AS year, unnest(['week', 'month', 'year']) AS grain,
    unnest([week(committer_day), month(committer_day), 0])::INT AS period
FROM linked_commits c JOIN affiliate_commits a USING (cmt_id) JOIN repos r USING (repo_id)
WHERE committer_day IS NOT NULL AND NOT EXISTS (
    FROM email_rules e WHERE e.repo_group_id IN (0, r.repo_group_id) AND (
        rule_kind = 'exclude_email' AND a.author_email = match_text
        OR rule_kind = 'exclude_domain' AND ends_with(a.author_email, match_text)))

-- uses: employers
SELECT role, repo_group_id, email, split_part(email, '@', 2) AS domain, sum(cmt_added)::BIGINT AS added
FROM employers JOIN commits USING (cmt_id) JOIN repos USING (repo_id)
WHERE state = 'new' AND affiliation = '(Unknown)' AND rg_recache = 1 GROUP BY ALL

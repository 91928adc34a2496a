-- uses: employers
SELECT cmt_id, a.email AS author_email, a.affiliation AS author_affiliation,
    c.email AS committer_email, c.affiliation AS committer_affiliation
FROM employers a JOIN employers c USING (cmt_id, state)
WHERE state = 'new' AND a.role = 'author' AND c.role = 'committer'

-- uses: employers
SELECT cmt_id, role, o.email AS old_email, o.affiliation AS old_affiliation,
    n.email AS new_email, n.affiliation AS new_affiliation
FROM employers o JOIN employers n USING (cmt_id, role)
WHERE o.state = 'old' AND n.state = 'new'
    AND o.raw IN (SELECT alias_email FROM all_aliases WHERE cntrb_last_modified >= TIMESTAMP '2024-12-01')

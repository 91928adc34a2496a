-- uses: all_aliases
SELECT address, min(cntrb_id) AS cntrb_id
FROM (SELECT cntrb_canonical AS address, cntrb_id FROM contributors UNION SELECT alias_email, cntrb_id FROM all_aliases)
GROUP BY address

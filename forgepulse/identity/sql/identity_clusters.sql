-- uses: all_aliases
WITH RECURSIVE held AS (
    FROM (
        SELECT cntrb_id, unnest([cntrb_email, cntrb_canonical]) AS address FROM contributors
        UNION SELECT cntrb_id, unnest([alias_email, canonical_email]) FROM all_aliases WHERE cntrb_active = 1
    ) WHERE address <> ''
), reaches AS (
    SELECT cntrb_id, cntrb_id AS other FROM contributors
    UNION
    SELECT r.cntrb_id, b.cntrb_id FROM reaches r JOIN held a ON a.cntrb_id = r.other JOIN held b USING (address)
)
SELECT r.cntrb_id, min(other) AS person_id, count(DISTINCT other) AS accounts, count(DISTINCT address) AS addresses
FROM reaches r LEFT JOIN held h ON h.cntrb_id = other GROUP BY r.cntrb_id

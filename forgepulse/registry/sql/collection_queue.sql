-- uses: phase_states
WITH states AS (
    SELECT * REPLACE (if(status = 'Error', if(collected IS NULL, 'Pending', 'Success'), status) AS status),
        places - count(*) FILTER (status = 'Collecting') OVER (PARTITION BY phase) AS free
    FROM phase_states
), candidates AS (
    SELECT phase, repo_id, free, true AS full_collection, size AS priority
    FROM states
    WHERE status = if(phase = 'git', 'Update', 'Pending') AND (phase <> 'secondary'
        OR repo_id IN (SELECT repo_id FROM states WHERE phase = 'core' AND status = 'Success'))
    UNION ALL
    SELECT phase, repo_id, free, false, epoch_us(collected)
    FROM states WHERE status = 'Success' AND collected <= TIMESTAMP '2025-01-01' - to_days(pause)
)
SELECT phase, row_number() OVER (PARTITION BY phase ORDER BY full_collection DESC, priority NULLS LAST, repo_id)::INT
    AS position, repo_id, full_collection
FROM candidates QUALIFY position <= free

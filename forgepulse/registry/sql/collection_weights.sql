-- uses: phase_states
SELECT repo_id, phase,
    floor(epoch(TIMESTAMP '2025-01-01' - coalesce(collected, repo_added)) / 86400)::BIGINT AS days,
    size - if(phase = 'git', 1.2, 1)::DOUBLE
        * if(collected IS NULL, pow(days, 4), if(days < 30, -1, 1) * pow(days - 30, 4)) AS weight
FROM phase_states

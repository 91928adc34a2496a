WITH texts AS (
    SELECT repo_id,
        [lower(w) FOR w IN regexp_extract_all(regexp_replace(msg_text, '@\w+', '', 'g'), '[A-Za-z]{2,}')] AS words
    FROM messages WHERE msg_kind IN ('issue', 'pull_request')
), training AS (
    SELECT repo_id, count(*) OVER () AS n
    FROM (
        FROM (SELECT repo_id, count(*) > 500 AS is_large FROM texts GROUP BY repo_id)
        QUALIFY is_large OR count(*) FILTER (is_large) OVER () < 8
    )
), counts AS (
    SELECT repo_id, array_to_string(words[start:start + size - 1], ' ') AS term, count(*) AS occurrences
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM texts)
    )
    GROUP BY ALL
), vocabulary AS (
    SELECT term, 1 + ln((1 + n) / (1 + count(*))) AS idf FROM counts JOIN training USING (repo_id)
    GROUP BY term, n HAVING 10 * count(*) BETWEEN n AND 9 * n ORDER BY sum(occurrences) DESC, term LIMIT 1000
)
SELECT repo_id, term, occurrences,
    occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY repo_id)) AS weight
FROM counts JOIN vocabulary USING (term)

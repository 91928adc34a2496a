WITH periods AS (
    SELECT repo_id, origin + ((day - origin) // 15 * 15)::INT AS period_start,
        count(*) FILTER (sentiment_label = -1) AS negative, count(*) FILTER (sentiment_label = 0) AS neutral,
        count(*) FILTER (sentiment_label = 1) AS positive,
        positive / count(*) AS positive_ratio, negative / count(*) AS negative_ratio
    FROM (
        SELECT *, msg_timestamp::DATE AS day, min(day) OVER (PARTITION BY repo_id) AS origin
        FROM messages WHERE sentiment_label IN (-1, 0, 1)
    )
    GROUP BY repo_id, period_start
)
SELECT *, 100 * positive_ratio / nullif(avg(positive_ratio) OVER earlier, 0) AS positive_index,
    100 * negative_ratio / nullif(avg(negative_ratio) OVER earlier, 0) AS negative_index
FROM periods
WINDOW earlier AS (PARTITION BY repo_id ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

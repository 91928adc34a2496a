WITH times AS (
    SELECT cmt_author_raw_email AS email, cmt_author_timestamp AS time, cmt_added,
        time - lag(time) OVER (PARTITION BY email ORDER BY time) > INTERVAL 30 MINUTE AS after_pause
    FROM commits WHERE cmt_author_timestamp IS NOT NULL
)
SELECT email, min(time) AS session_start, max(time) AS session_end, count(*) AS file_rows,
    sum(cmt_added)::BIGINT AS added
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY email ORDER BY time) AS session FROM times)
GROUP BY email, session

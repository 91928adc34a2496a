-- uses: daily_metric_matrix
WITH days AS (
    SELECT *, sum(value) OVER series AS total, 1.962341461 * stddev_samp(value) OVER series / sqrt(1000) AS half_width
    FROM (UNPIVOT daily_metric_matrix ON COLUMNS(* EXCLUDE (repo_id, day)) INTO NAME metric VALUE value)
    WINDOW series AS (PARTITION BY repo_id, metric)
), insights AS (
    SELECT repo_id, metric, day, value, total / 1000 AS mean, half_width,
        100 * abs(1000 * value - total) / total AS score
    FROM days WHERE total > 0 AND day >= DATE '2024-12-18' AND abs(value - total / 1000) > half_width
    QUALIFY row_number() OVER (PARTITION BY repo_id, metric ORDER BY score DESC, day) = 1
)
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY score DESC, metric)::INT AS position,
    * EXCLUDE (repo_id)
FROM insights QUALIFY position <= 2

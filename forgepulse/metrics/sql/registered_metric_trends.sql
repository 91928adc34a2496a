-- uses: daily_metric_matrix
WITH days AS (
    SELECT repo_id, metric, value, day - DATE '2022-04-07' AS t, avg(t) OVER weekday AS mean_t,
        avg(value) OVER weekday AS mean_value, t - mean_t AS run, value - mean_value AS rise
    FROM (UNPIVOT daily_metric_matrix ON COLUMNS(* EXCLUDE (repo_id, day)) INTO NAME metric VALUE value)
    WINDOW weekday AS (PARTITION BY repo_id, metric, dayofweek(day))
), sloped AS (
    SELECT *, regr_slope(rise, run) OVER (PARTITION BY repo_id, metric) AS slope FROM days
)
SELECT repo_id, metric, sum(value)::BIGINT AS total, any_value(slope) AS slope,
    sqrt(avg((rise - slope * run) ** 2)) AS rmse, sum(mean_value + slope * (run + 14)) FILTER (t >= 986) AS forecast
FROM sloped GROUP BY repo_id, metric HAVING bool_or(value <> 0)

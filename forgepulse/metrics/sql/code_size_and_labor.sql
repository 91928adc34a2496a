-- uses: latest_scan
WITH levels AS (
    SELECT repo_id, if(grouping(name) = 1, 'repo', 'language') AS level, coalesce(name, '(all)') AS language,
        count(*) AS files, sum(f.total_lines)::BIGINT AS total_lines, sum(f.code_lines)::BIGINT AS code_lines,
        sum(f.comment_lines)::BIGINT AS comment_lines, sum(f.blank_lines)::BIGINT AS blank_lines,
        sum(code_complexity)::BIGINT AS complexity, round(avg(f.total_lines))::BIGINT AS avg_total_lines,
        round(avg(f.comment_lines))::BIGINT AS avg_comment_lines, round(avg(f.blank_lines))::BIGINT AS avg_blank_lines,
        round(avg(code_complexity))::BIGINT AS avg_complexity, avg(code_complexity) * sum(f.code_lines) + 20 AS hours
    FROM (SELECT *, coalesce(programming_language, '(none)') AS name FROM latest_scan) f
    GROUP BY GROUPING SETS ((repo_id, name), (repo_id))
)
SELECT *, 50 * labor_hours AS labor_cost
FROM (
    SELECT * EXCLUDE (hours),
        if(level = 'repo', sum(hours) FILTER (level = 'language') OVER (PARTITION BY repo_id), hours) AS labor_hours
    FROM levels
)

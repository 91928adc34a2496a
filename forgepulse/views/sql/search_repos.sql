WITH hits AS (
    SELECT repo_id, split_part(repo_git, '/', 4) AS owner, repo_name,
        (SELECT count(DISTINCT cmt_commit_hash) FROM commits WHERE repo_id = r.repo_id) AS commits
    FROM repos r WHERE regexp_matches(repo_name, '[kK][iI][tT]') OR regexp_matches(owner, '[kK][iI][tT]')
), paged AS (
    SELECT *, row_number() OVER (ORDER BY commits DESC, repo_id) AS position, (position - 1) // 25 AS page FROM hits
)
SELECT *, page < max(page) OVER () AS has_next_page FROM paged

SELECT repo_group_id, min(rg_name) AS rg_name, count(*) AS sub_projects,
    arg_min(primary_language, (-speakers, primary_language)) AS main_language, max(repo_added) AS last_added
FROM (SELECT *, count(*) OVER (PARTITION BY repo_group_id, primary_language) AS speakers FROM repos)
GROUP BY repo_group_id

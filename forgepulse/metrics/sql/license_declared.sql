-- uses: license_files
SELECT repo_id, license, count(*) AS files FROM license_files GROUP BY ALL

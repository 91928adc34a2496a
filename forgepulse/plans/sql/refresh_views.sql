-- uses: repo_directory
FROM repo_directory

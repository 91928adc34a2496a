-- uses: latest_scan
WITH patterns(ending, language, pattern) AS (VALUES
    ('.c', 'C', '#include\s*<(\w*)>'), ('.c', 'C', '#include\s*"(\w*)"'),
    ('.cpp', 'C++', '#include\s*<(\w*)>'), ('.cpp', 'C++', '#include\s*"(\w*)"'),
    ('.cs', 'C#', 'using\s*(\w*)\s*;'),
    ('.go', 'go', 'import\s+"(\w+)"'),
    ('.java', 'java', 'import\s*(\w*)\s*;'),
    ('.js', 'javascript', 'import\s*(\w*)'),
    ('.kt', 'kotlin', 'import\s+([\w.]+)'),
    ('.php', 'php', 'include\s*''(.*)'';'), ('.php', 'php', 'include\s*"(.*)";'),
    ('.rb', 'ruby', 'require(?:_relative)?\s*"(.*)"'),
    ('.rs', 'rust', 'use\s+([\w:]+)(?:\s+as\s+[\w:]+)?(?:\s*\*\s*)?[;\n]'),
    ('.vb', 'visual basic', 'Imports\s*(.*)')
), found AS (
    SELECT repo_id, language, unnest(if(language = 'go' AND len(blocks) > 0,
        regexp_extract_all(array_to_string(blocks, ' '), '\w+'), regexp_extract_all(content, pattern, 1))) AS dep_name
    FROM (SELECT *, regexp_extract_all(content, 'import\s+\(([^)]*)\)', 1) AS blocks FROM latest_scan)
        JOIN patterns ON ending = regexp_extract(file_path, '\.[^.]*$')
)
SELECT *, count(*) AS dep_count FROM found WHERE dep_name <> '' GROUP BY ALL

SELECT
    file_path AS file_name, 'budget' AS kind, replace(file_path[:-5], '_budget', '') AS project_id
FROM landing_files
WHERE regexp_full_match(file_path, '[^/]*_budget\.csv')
UNION ALL
SELECT file_path, 'expenses', file_path[:-4]
FROM landing_files
WHERE regexp_full_match(file_path, '[^/]*\.db')

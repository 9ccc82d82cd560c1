SELECT b.*, coalesce(a.project_id, b.project_id) AS canonical_id
FROM budget_rows AS b
LEFT JOIN project_aliases AS a ON a.alias_id = b.project_id

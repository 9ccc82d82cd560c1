WITH touched AS (
    SELECT project_id, date FROM registered_budget_rows
    WHERE received_at >= '2025-07-01 00:00:00+00'
    UNION
    SELECT project_id, date FROM registered_expense_rows
    WHERE received_at >= '2025-07-01 00:00:00+00'
)
SELECT g.*, t.project_id IS NOT NULL AS refreshed
FROM gold AS g
LEFT JOIN touched AS t ON t.project_id = g.project_id AND t.date IS NOT DISTINCT FROM g.date

WITH sides AS (
    SELECT delivered_id, project_id, true AS is_budget FROM registered_budget_rows
    UNION
    SELECT delivered_id, project_id, false FROM registered_expense_rows
)
SELECT
    'raw' AS stage, delivered_id AS project_id,
    bool_or(is_budget) AS in_budget, bool_or(NOT is_budget) AS in_expenses
FROM sides GROUP BY delivered_id
UNION ALL
SELECT 'canonical', project_id, bool_or(is_budget), bool_or(NOT is_budget)
FROM sides GROUP BY project_id

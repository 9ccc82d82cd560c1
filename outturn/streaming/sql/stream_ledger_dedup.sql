SELECT project_id, id, year, month, department, category, amount_local
FROM expense_rows
QUALIFY id IS NULL OR row_number() OVER (
    PARTITION BY project_id, id, year, month, department, category, amount_local
) = 1

-- Each silver row of either side, with the number of rows that it pairs with.
WITH sides AS (
    SELECT 'budget' AS side, delivered_id, project_id, date, department, category, budget_eur AS eur
    FROM registered_budget_rows
    UNION ALL
    SELECT 'expenses', delivered_id, project_id, date, department, category, amount_eur
    FROM registered_expense_rows
)
SELECT
    *,
    count(*) OVER (PARTITION BY project_id, date, department, category)
        - count(*) OVER (PARTITION BY project_id, date, department, category, side) AS partners
FROM sides

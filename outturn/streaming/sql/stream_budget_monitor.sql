WITH budgets AS (
    SELECT project_id, date, sum(budget_eur) AS budget_eur FROM silver_budget GROUP BY ALL
)
SELECT
    project_id,
    date,
    count(*) AS row_count,
    sum(amount_eur) AS actual_eur,
    budget_eur,
    budget_eur - sum(amount_eur) AS remaining_eur,
    max(received_at) AS last_received_at
FROM registered_expense_rows
LEFT JOIN budgets USING (project_id, date)
WHERE date IS NOT NULL
GROUP BY project_id, date, budget_eur

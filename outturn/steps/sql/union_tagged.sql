SELECT
    'Expense' AS record_type, date, project_id, country, department, category,
    amount_eur AS amount_eur_final
FROM silver_expenses
UNION ALL
SELECT 'Budget', date, project_id, country, department, category, budget_eur FROM silver_budget

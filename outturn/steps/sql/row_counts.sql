SELECT
    'silver_budget' AS table_name, count(*) AS row_count, count(budget_eur) AS rows_with_amount,
    count(*) - count(budget_eur) AS rows_without_amount
FROM silver_budget
UNION ALL
SELECT 'silver_expenses', count(*), count(amount_eur), count(*) - count(amount_eur)
FROM silver_expenses

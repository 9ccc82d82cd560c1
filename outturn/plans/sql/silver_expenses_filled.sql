SELECT
    date, department, category, amount_local, coalesce(amount_eur, 0) AS amount_eur, project_id,
    country
FROM silver_expenses
WHERE date IS NOT NULL

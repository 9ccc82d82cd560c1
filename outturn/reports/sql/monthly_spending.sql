SELECT
    project_id, department, date,
    date_diff('month', DATE '2023-01-31', date) AS month_number,
    sum(amount_eur) AS actual_eur
FROM silver_expenses
WHERE date IS NOT NULL AND amount_eur IS NOT NULL
GROUP BY ALL

SELECT
    project_id, date, department, category, amount_local,
    count(DISTINCT id) AS entry_count,
    min(id) AS first_id,
    max(id) AS last_id,
    amount_local * rate * (count(DISTINCT id) - 1) AS excess_eur
FROM registered_expense_rows
WHERE date IS NOT NULL AND amount_local > 0
GROUP BY project_id, date, department, category, amount_local, rate
HAVING count(DISTINCT id) > 1

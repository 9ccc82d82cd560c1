SELECT project_id, category, count(*) AS approx_rows
FROM expense_rows
GROUP BY ALL
HAVING count(*) > (SELECT 0.005 * count(*) FROM expense_rows)

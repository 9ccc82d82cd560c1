SELECT department, row_number() OVER (ORDER BY department NULLS LAST) AS department_id
FROM gold
GROUP BY department

WITH budgets AS (
    SELECT project_id, department, year(date)::INT AS year, sum(budget_eur) AS annual_budget_eur
    FROM silver_budget
    GROUP BY ALL
),
running AS (
    SELECT
        project_id, department, year(date)::INT AS year, received_at AS alerted_at,
        sum(amount_eur) OVER (PARTITION BY project_id, department, year(date) ORDER BY received_at)
            AS spent_eur
    FROM registered_expense_rows
    WHERE amount_eur IS NOT NULL
)
SELECT r.*, annual_budget_eur
FROM running AS r
JOIN budgets AS b
    ON b.project_id = r.project_id
    AND b.year = r.year
    AND b.department IS NOT DISTINCT FROM r.department
WHERE annual_budget_eur > 0 AND spent_eur - annual_budget_eur > 0.005
QUALIFY row_number() OVER (PARTITION BY r.project_id, r.department, r.year ORDER BY alerted_at) = 1

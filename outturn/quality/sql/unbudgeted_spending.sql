WITH judged AS (
    SELECT
        project_id,
        amount_eur,
        (
            SELECT max(
                CASE
                    WHEN b.date IS DISTINCT FROM e.date THEN 2
                    WHEN b.department IS DISTINCT FROM e.department THEN 3
                    WHEN b.category IS DISTINCT FROM e.category THEN 4
                    ELSE 5
                END
            )
            FROM silver_budget AS b
            WHERE b.project_id = e.project_id
        ) AS first_difference
    FROM silver_expenses AS e
)
SELECT
    project_id,
    ['project', 'month', 'department', 'category'][coalesce(first_difference, 1)] AS no_budget_for,
    count(*) AS row_count,
    coalesce(sum(amount_eur), 0) AS actual_eur
FROM judged
WHERE first_difference IS DISTINCT FROM 5
GROUP BY ALL

WITH silent AS (
    SELECT project_id, date FROM silver_budget WHERE date <= '2025-06-30'
    EXCEPT
    SELECT project_id, date FROM silver_expenses WHERE amount_local IS NOT NULL
),
runs AS (
    SELECT
        *,
        year(date) * 12 + month(date) - rank() OVER (PARTITION BY project_id ORDER BY date) AS run
    FROM silent
)
SELECT project_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS month_count
FROM runs
GROUP BY project_id, run

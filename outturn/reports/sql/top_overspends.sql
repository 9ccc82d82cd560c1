WITH totals AS (
    SELECT
        country, year, project_id, category,
        coalesce(sum(planned), 0) AS budget_eur,
        coalesce(sum(spent), 0) AS actual_eur,
        actual_eur - budget_eur AS overspend_eur
    FROM silver_amounts
    WHERE date <= '2025-06-30'
    GROUP BY country, year, project_id, category
)
SELECT
    country,
    year,
    row_number() OVER (
        PARTITION BY country, year ORDER BY overspend_eur DESC, project_id, category
    )::INT AS place,
    * EXCLUDE (country, year)
FROM totals
WHERE overspend_eur > 0.005
QUALIFY place <= 10

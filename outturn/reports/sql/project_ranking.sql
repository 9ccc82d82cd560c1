WITH totals AS (
    SELECT
        year, project_id, country,
        sum(planned) AS budget_eur,
        sum(spent) AS actual_eur,
        sum(spent) / sum(planned) AS spent_ratio
    FROM silver_amounts
    WHERE date <= '2025-06-30'
    GROUP BY ALL
    HAVING sum(planned) > 0 AND count(spent) > 0
)
SELECT
    *,
    rank() OVER (home ORDER BY spent_ratio DESC) AS country_rank,
    rank() OVER (PARTITION BY year ORDER BY spent_ratio DESC) AS overall_rank,
    sum(actual_eur) OVER home / sum(budget_eur) OVER home AS country_ratio
FROM totals
WINDOW home AS (PARTITION BY year, country)

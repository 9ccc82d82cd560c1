WITH totals AS (
    SELECT
        year(date)::INT AS year,
        original_currency,
        count(DISTINCT project_id) AS project_count,
        sum(amount_local) AS total_local,
        sum(amount_eur) AS total_eur
    FROM silver_expenses
    WHERE date IS NOT NULL AND amount_local IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN sum(total_eur) OVER whole > 0 THEN total_eur / sum(total_eur) OVER whole END
        AS eur_share
FROM totals
WINDOW whole AS (PARTITION BY year)

WITH spending AS (
    SELECT
        project_id,
        year(date)::INT AS year,
        sum(amount_eur) FILTER (historical_rate IS NOT NULL) AS pinned_eur,
        sum(amount_local * historical_rate) FILTER (rate IS NOT NULL) AS historical_eur,
        count(amount_local) FILTER (rate IS NULL OR historical_rate IS NULL) AS skipped_rows
    FROM revalued_expense_rows
    WHERE date <= '2025-06-30'
    GROUP BY ALL
),
budgets AS (
    SELECT project_id, year, sum(planned) AS planned
    FROM silver_amounts
    WHERE date <= '2025-06-30'
    GROUP BY ALL
)
SELECT
    project_id, year, coalesce(planned, 0) AS budget_eur, pinned_eur, historical_eur, skipped_rows,
    historical_eur - budget_eur AS spending_variance_eur,
    pinned_eur - historical_eur AS fx_effect_eur
FROM spending
LEFT JOIN budgets USING (project_id, year)
WHERE pinned_eur IS NOT NULL

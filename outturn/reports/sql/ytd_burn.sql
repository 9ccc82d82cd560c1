SELECT
    project_id,
    last_day(make_date(year, through, 1)) AS date,
    coalesce(sum(planned) FILTER (month <= through), 0) AS ytd_budget_eur,
    coalesce(sum(spent) FILTER (month <= through), 0) AS ytd_actual_eur,
    coalesce(sum(planned), 0) AS annual_budget_eur,
    annual_budget_eur - ytd_actual_eur AS remaining_eur,
    CASE WHEN annual_budget_eur > 0 THEN ytd_actual_eur / annual_budget_eur END AS burn_ratio
FROM (
    SELECT project_id, year, month(date) AS month, planned, spent, unnest(range(1, 13)) AS through
    FROM silver_amounts
    WHERE date IS NOT NULL
)
GROUP BY project_id, year, through

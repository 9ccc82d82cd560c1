SELECT
    project_id,
    department,
    coalesce(sum(planned) FILTER (month(date) <= 6), 0) AS closed_budget_eur,
    coalesce(sum(planned) FILTER (month(date) > 6), 0) AS open_budget_eur,
    sum(spent) FILTER (month(date) <= 6) AS closed_actual_eur,
    closed_actual_eur + open_budget_eur AS outlook_eur,
    CASE WHEN closed_budget_eur > 0 THEN closed_actual_eur * sum(planned) / closed_budget_eur END
        AS paced_outlook_eur
FROM silver_amounts
WHERE year = 2025
GROUP BY project_id, department

SELECT
    project_id, date, department, category, country,
    count(*) FILTER (record_type = 'Budget') AS budget_row_count,
    count(*) FILTER (record_type = 'Expense') AS expense_row_count,
    sum(planned) AS budget_eur,
    sum(spent) AS actual_eur,
    sum(spent) - sum(planned) AS variance_eur,
    CASE WHEN sum(planned) > 0 THEN sum(spent) / sum(planned) END AS spent_ratio,
    CASE
        WHEN count(DISTINCT record_type) = 2 THEN 'both'
        WHEN min(record_type) = 'Budget' THEN 'budget_only'
        ELSE 'expenses_only'
    END AS coverage
FROM silver_amounts
GROUP BY ALL

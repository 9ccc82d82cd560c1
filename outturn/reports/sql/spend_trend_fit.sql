SELECT
    project_id,
    department,
    count(*)::INT AS month_count,
    covar_pop(actual_eur, month_number) / var_pop(month_number) AS slope_eur,
    avg(actual_eur) - slope_eur * avg(month_number) AS intercept_eur,
    intercept_eur + 35 * slope_eur AS december_2025_eur
FROM monthly_spending
WHERE date <= '2025-06-30'
GROUP BY project_id, department
HAVING count(*) >= 6

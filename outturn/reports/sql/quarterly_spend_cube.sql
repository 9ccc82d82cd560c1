SELECT
    grouping(year_quarter, country, department)::INT AS rolled_up,
    year_quarter, country, department,
    coalesce(sum(planned), 0) AS budget_eur,
    coalesce(sum(spent), 0) AS actual_eur,
    count(DISTINCT project_id) AS project_count
FROM (SELECT *, year || '-Q' || quarter(date) AS year_quarter FROM silver_amounts)
WHERE date IS NOT NULL
GROUP BY CUBE (year_quarter, country, department)
HAVING count(*) > 0

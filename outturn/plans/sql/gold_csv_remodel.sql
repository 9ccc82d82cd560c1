-- Empty text and null are the same in a CSV export.
SELECT
    strftime(date, '%Y%m%d')::INT AS date_id,
    dense_rank() OVER (ORDER BY nullif(department, '') NULLS LAST) AS department_id,
    dense_rank() OVER (ORDER BY nullif(country, '') NULLS LAST) AS country_id,
    dense_rank() OVER (ORDER BY nullif(category, '') NULLS LAST) AS category_id,
    dense_rank() OVER (ORDER BY nullif(project_id, '') NULLS LAST) AS project_id_numeric,
    budget_eur,
    amount_eur
FROM gold

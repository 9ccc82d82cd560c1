SELECT
    *,
    strftime(date, '%Y%m%d')::INT AS date_id,
    dense_rank() OVER (ORDER BY department NULLS LAST) AS department_id,
    dense_rank() OVER (ORDER BY country NULLS LAST) AS country_id,
    dense_rank() OVER (ORDER BY category NULLS LAST) AS category_id,
    dense_rank() OVER (ORDER BY project_id NULLS LAST) AS project_id_numeric
FROM gold

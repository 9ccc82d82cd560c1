SELECT project_id, row_number() OVER (ORDER BY project_id NULLS LAST) AS project_id_numeric
FROM gold
GROUP BY project_id

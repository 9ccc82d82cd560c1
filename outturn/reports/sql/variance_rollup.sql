SELECT
    year,
    depth::INT AS depth,
    CASE WHEN depth >= 1 THEN country END AS country,
    CASE WHEN depth >= 2 THEN project_id END AS project_id,
    CASE WHEN depth >= 3 THEN department END AS department,
    CASE WHEN depth >= 4 THEN category END AS category,
    coalesce(sum(planned), 0) AS budget_eur,
    coalesce(sum(spent), 0) AS actual_eur,
    coalesce(sum(spent), 0) - coalesce(sum(planned), 0) AS variance_eur
FROM (SELECT *, unnest(range(5)) AS depth FROM silver_amounts WHERE date <= '2025-06-30')
GROUP BY ALL

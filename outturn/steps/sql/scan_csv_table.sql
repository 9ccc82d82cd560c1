SELECT * REPLACE (
    nullif(department, '') AS department, nullif(category, '') AS category,
    nullif(project_id, '') AS project_id, nullif(country, '') AS country,
    nullif(original_currency, '') AS original_currency
)
FROM gold

SELECT country, row_number() OVER (ORDER BY country NULLS LAST) AS country_id
FROM gold
GROUP BY country

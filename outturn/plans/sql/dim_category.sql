SELECT category, row_number() OVER (ORDER BY category NULLS LAST) AS category_id
FROM gold
GROUP BY category

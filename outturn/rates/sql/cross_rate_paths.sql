WITH RECURSIVE distances (currency, hops) AS (
    SELECT 'EUR', 0
    UNION
    SELECT m.base_currency, d.hops + 1
    FROM distances AS d
    JOIN latest_rate_matrix AS m ON m.target_currency = d.currency
    WHERE d.hops < (SELECT count(DISTINCT base_currency) FROM latest_rate_matrix)
),
first_steps AS (
    SELECT m.*
    FROM latest_rate_matrix AS m
    JOIN distances AS d ON m.target_currency = d.currency
    WHERE m.base_currency <> 'EUR'
    QUALIFY row_number() OVER (PARTITION BY m.base_currency ORDER BY d.hops, d.currency) = 1
),
routes (currency, hops, next_currency, rate) AS (
    SELECT 'EUR', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT s.base_currency, r.hops + 1, r.currency, s.rate * r.rate
    FROM routes AS r
    JOIN first_steps AS s ON s.target_currency = r.currency
)
SELECT * FROM (SELECT DISTINCT currency FROM project_registry) LEFT JOIN routes USING (currency)

WITH shares AS (
    SELECT
        country, category,
        sum(amount_eur) AS actual_eur,
        row_number() OVER (PARTITION BY country ORDER BY actual_eur DESC, category)::INT AS place,
        actual_eur / sum(actual_eur) OVER (PARTITION BY country) AS spend_share
    FROM silver_expenses
    GROUP BY country, category
    HAVING sum(amount_eur) > 0.005
)
SELECT
    *,
    sum(spend_share) OVER (PARTITION BY country ORDER BY place) AS cumulative_share,
    cumulative_share - spend_share < 0.8 AS in_top_80
FROM shares

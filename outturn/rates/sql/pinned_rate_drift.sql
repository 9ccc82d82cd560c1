WITH spent AS (
    SELECT
        original_currency AS currency,
        coalesce(sum(amount_local), 0) AS total_local,
        rate AS pinned_rate
    FROM silver_expenses
    WHERE original_currency <> 'EUR'
    GROUP BY ALL
)
SELECT
    s.*,
    m.rate AS market_rate,
    m.fetched_at AS quoted_at,
    CASE WHEN pinned_rate > 0 THEN m.rate / pinned_rate END AS market_ratio,
    total_local * (m.rate - pinned_rate) AS revaluation_eur
FROM spent AS s
LEFT JOIN latest_rate_matrix AS m ON m.base_currency = s.currency AND m.target_currency = 'EUR'

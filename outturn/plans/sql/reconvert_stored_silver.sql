SELECT e.* EXCLUDE (rate, amount_eur), s.rate, e.amount_local * s.rate AS amount_eur
FROM silver_expenses AS e
LEFT JOIN rate_snapshot AS s ON s.currency = e.original_currency

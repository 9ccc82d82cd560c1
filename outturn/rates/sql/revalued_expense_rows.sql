SELECT
    e.*,
    CASE WHEN original_currency = 'EUR' THEN 1 ELSE q.rate END AS historical_rate,
    CASE WHEN original_currency <> 'EUR' THEN q.fetched_at END AS rate_fetched_at
FROM registered_expense_rows AS e
ASOF LEFT JOIN closing_quotes AS q ON e.original_currency = q.currency AND e.date >= q.quoted_on

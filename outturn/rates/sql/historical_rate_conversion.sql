SELECT
    project_id, id, date, original_currency, amount_local,
    historical_rate AS rate, rate_fetched_at, amount_local * historical_rate AS amount_eur
FROM revalued_expense_rows

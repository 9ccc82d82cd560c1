SELECT
    delivered_id AS project_id, id, year, month, department, category, amount_text AS amount_local,
    stated_eur AS amount_eur, currency, received_at, e.project_id AS canonical_id, country,
    original_currency
FROM registered_expense_rows AS e

SELECT
    id, year, month, department, category, amount_text AS amount_local, stated_eur AS amount_eur,
    currency, delivered_id AS project_id, country, original_currency
FROM registered_expense_rows
WHERE year = '2025' AND month = '07'

SELECT
    project_id, id, date, original_currency, amount_local, amount_eur,
    CASE WHEN amount_local IS NULL THEN 'missing_amount' ELSE rate_status END AS status
FROM registered_expense_rows

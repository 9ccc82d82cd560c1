SELECT
    department, category, amount_local, project_id, country, original_currency, date, rate,
    amount_eur
FROM registered_expense_rows

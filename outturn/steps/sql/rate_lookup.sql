SELECT project_id, id, original_currency, rate, rate_status FROM registered_expense_rows

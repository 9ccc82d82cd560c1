SELECT project_id, id, amount_local, rate, amount_eur FROM registered_expense_rows

SELECT project_id, year, month, department, category, amount_local, received_at FROM expense_rows

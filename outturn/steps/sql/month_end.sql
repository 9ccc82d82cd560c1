SELECT delivered_id AS project_id, id, year, month, date FROM examined_expense_rows

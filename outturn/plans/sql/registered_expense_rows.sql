SELECT * FROM examined_expense_rows WHERE project_id IS NOT NULL

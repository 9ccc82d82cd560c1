SELECT * FROM budget_rows UNION ALL BY NAME SELECT * FROM expense_rows

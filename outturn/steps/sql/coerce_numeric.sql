SELECT delivered_id AS project_id, id, amount_text AS amount_local, e.amount_local AS amount
FROM examined_expense_rows AS e

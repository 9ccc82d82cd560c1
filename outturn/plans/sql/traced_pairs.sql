-- Gold, with the id and arrival of the budget row (x) and the ledger row (y) behind each pair.
SELECT
    b.department, b.category, b.budget_eur, b.project_id, b.country, b.date,
    b.id AS id_x, b.received_at AS received_at_x,
    e.amount_local, e.original_currency,
    e.id AS id_y, e.received_at AS received_at_y,
    e.rate, e.amount_eur
FROM registered_budget_rows AS b
JOIN registered_expense_rows AS e
    ON b.project_id = e.project_id
    AND b.date IS NOT DISTINCT FROM e.date
    AND b.department IS NOT DISTINCT FROM e.department
    AND b.category IS NOT DISTINCT FROM e.category

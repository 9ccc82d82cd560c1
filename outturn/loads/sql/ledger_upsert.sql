SELECT project_id, id, received_at, date, department, category, amount_local, amount_eur
FROM registered_expense_rows
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project_id, id
    ORDER BY received_at DESC, amount_local DESC NULLS LAST, date DESC NULLS LAST,
        department DESC NULLS LAST, category DESC NULLS LAST
) = 1

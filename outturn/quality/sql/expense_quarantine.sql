SELECT
    delivered_id AS project_id, id, year, month, department, category,
    amount_text AS amount_local, received_at,
    CASE
        WHEN e.project_id IS NULL THEN 'unknown_project'
        WHEN date IS NULL THEN 'bad_period'
        WHEN coalesce(trim(department, ' '), '') = '' OR coalesce(trim(category, ' '), '') = ''
            THEN 'missing_label'
        WHEN amount_text IS NOT NULL AND e.amount_local IS NULL THEN 'bad_amount'
        WHEN amount_text IS NULL AND date < '2025-07-01' THEN 'missing_amount'
        WHEN e.amount_local IS NOT NULL AND rate IS NULL THEN 'no_rate'
    END AS reason
FROM examined_expense_rows AS e
WHERE reason IS NOT NULL
